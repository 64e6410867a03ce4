"""Exact ranked search of documents by their words, with a ball tree over sparse vectors.

``search`` gives the ``k`` best documents for each query. A document's score is the inner product of two integer vectors
over words: how often the query has a word times the word's weight, which falls with the number of documents that hold it,
and the word's strength in the document, which rises with its count there and falls with the document's length.

Each task reads its documents in batches and builds a tree over each. A node is a ball: the mean of its documents and the
distance of the farthest one. No document in a ball can score more than the query's product with the mean, plus the query's
length times the radius. So for each query the nodes are opened in order of that bound, until it falls below the score that
the query's ``k``-th document has in this task. Bounds are floating point and are rounded up by more than their error;
scores are integers and exact. Vectors cover the words of the queries alone, scaled by the roots of the weights; this keeps
common words from widening the balls.

Queries are taken in blocks of at most ``BLOCK_WORDS`` different words (or one query with more), and each block reads the
documents once. All documents take part in all of it.

Words are runs of ASCII letters and digits and of all characters beyond ASCII; only A to Z are lower-cased. Null texts have
no words. Each row is a document, and each row of the queries a query, also where ids repeat. Equal scores are ordered by
``doc_id``, null last. Documents with a score of 0 are not returned, so a query without known words has no rows.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import work_dir

BLOCK_WORDS = 200_000
TREE_DOCUMENTS = 8192
TREE_ENTRIES = 2_000_000
LEAF_DOCUMENTS = 48
# Sums of up to BLOCK_WORDS products are off by far less than this share of their terms.
ROUNDING = 1e-9

_WORD_BYTES = {*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(0x80, 0x100)}
_TO_WORDS = bytes(b if b in _WORD_BYTES else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_TO_WORDS).split()


@dataclass
class QueryBlock:
    """Queries as (id, word numbers, counts), and the number of each word."""

    queries: list[tuple[int | None, np.ndarray, np.ndarray]] = field(default_factory=list)
    numbers: dict[bytes, int] = field(default_factory=dict)


def query_blocks(queries: DataFrame, id_column: str) -> Iterator[QueryBlock]:
    """The queries in blocks; the driver holds one partition of their table at a time."""
    block = QueryBlock()
    for item, text in queries.select(id_column, F.col("text").cast("binary")).toLocalIterator():
        found = words(None if text is None else bytes(text))
        if block.queries and len(block.numbers) + len(set(found)) > BLOCK_WORDS:
            yield block
            block = QueryBlock()
        numbers = np.array([block.numbers.setdefault(w, len(block.numbers)) for w in found], np.int64)
        block.queries.append((item, *np.unique(numbers, return_counts=True)))
    if block.numbers:
        yield block


def _count_words(numbers: dict[bytes, int]):
    """For each document with a word: how many it has, and the counts of those that the queries use."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                found = words(text)
                if found:
                    known = np.array([i for i in map(numbers.get, found) if i is not None], np.int64)
                    rows.append((doc_id, len(found), *np.unique(known, return_counts=True)))
            ids, sizes, used, counts = zip(*rows) if rows else ([], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(used, pa.list_(pa.int64())),
                 pa.array(counts, pa.list_(pa.int64()))], ["doc_id", "n_words", "numbers", "counts"])
    return count


@dataclass
class Vectors:
    """Sparse vectors one after another: ``starts`` has the first entry of each, ``values`` are exact strengths."""

    ids: np.ndarray
    starts: np.ndarray
    numbers: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> Vectors:
        ends = np.append(self.starts, len(self.numbers))[rows + 1]
        sizes = ends - self.starts[rows]
        starts = np.cumsum(sizes) - sizes
        entries = np.arange(sizes.sum()) + np.repeat(self.starts[rows] - starts, sizes)
        return Vectors(self.ids[rows], starts, self.numbers[entries], self.values[entries])

    def products(self, dense: np.ndarray, values: np.ndarray) -> np.ndarray:
        """The product of each vector, with ``values`` for its own, with a dense one; no vector may be empty."""
        return np.add.reduceat(dense[self.numbers] * values, self.starts)


@dataclass
class Ball:
    numbers: np.ndarray
    centre: np.ndarray
    radius: float
    parts: tuple[Ball, Ball] | None
    vectors: Vectors | None


def grow_tree(vectors: Vectors, roots: np.ndarray, scratch: np.ndarray) -> Ball:
    """A ball around the vectors, scaled by ``roots``, divided in halves down to a few vectors.

    ``scratch`` is a dense vector of zeros; it is left so.
    """
    scaled = vectors.values * roots[vectors.numbers]
    lengths = np.add.reduceat(scaled * scaled, vectors.starts)

    def distances(numbers: np.ndarray, point: np.ndarray) -> np.ndarray:
        """Squares of the distances to a point, rounded up."""
        scratch[numbers] = point
        products = vectors.products(scratch, scaled)
        scratch[numbers] = 0
        both = lengths + point @ point
        return np.maximum(both - 2 * products, 0) + ROUNDING * both

    numbers, places = np.unique(vectors.numbers, return_inverse=True)
    centre = np.bincount(places, scaled) / len(vectors.ids)
    from_centre = distances(numbers, centre)
    ball = Ball(numbers, centre, math.sqrt(from_centre.max()), None, None)
    if len(vectors.ids) <= LEAF_DOCUMENTS:
        ball.vectors = vectors
        return ball

    def from_vector(row: int) -> np.ndarray:
        entries = slice(vectors.starts[row], np.append(vectors.starts, len(scaled))[row + 1])
        return distances(vectors.numbers[entries], scaled[entries])

    from_first = from_vector(int(from_centre.argmax()))
    nearer = np.argsort(from_first - from_vector(int(from_first.argmax())), kind="stable")
    half = len(nearer) // 2
    ball.parts = tuple(grow_tree(vectors.take(np.sort(rows)), roots, scratch) for rows in (nearer[:half], nearer[half:]))
    return ball


class BestDocuments:
    """The ``k`` best documents of one query so far, highest score first."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.empty(0, np.int64), np.empty(0, np.int64)

    @property
    def least(self) -> int:
        """What a document must score to matter."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least
        if good.any():
            scores, ids = np.append(self.scores, scores[good]), np.append(self.ids, ids[good])
            best = np.lexsort((ids, -scores))[:self.k]
            self.scores, self.ids = scores[best], ids[best]


def search_tree(tree: Ball, weighted: np.ndarray, scaled: np.ndarray, length: float, best: BestDocuments) -> int:
    """Adds the tree's best documents for a query; returns how many were scored.

    The query is given dense: ``weighted`` with whole weights, ``scaled`` with their roots, of the given length.
    """
    def bound(ball: Ball) -> float:
        return (scaled[ball.numbers] @ ball.centre + length * ball.radius) * (1 + ROUNDING) + 1

    waiting, opened, scored = [(-bound(tree), 0, tree)], 0, 0
    while waiting:
        negative, _, ball = heapq.heappop(waiting)
        if -negative < best.least:
            break
        if ball.vectors is not None:
            best.add(ball.vectors.products(weighted, ball.vectors.values), ball.vectors.ids)
            scored += len(ball.vectors.ids)
            continue
        for part in ball.parts:
            opened += 1
            heapq.heappush(waiting, (-bound(part), opened, part))
    return scored


NO_ID = np.iinfo(np.int64).max  # stands for a missing doc_id inside a task, and comes last there


def _searcher(block: QueryBlock, weights: np.ndarray, documents: int, total_words: int, k: int):
    roots = np.sqrt(weights.astype(float))

    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[Ball]:
        scratch, waiting, rows, entries = np.zeros(len(weights)), [], 0, 0
        for batch in batches:
            waiting.append(batch)
            rows, entries = rows + len(batch), entries + len(batch["numbers"].flatten())
            if rows >= TREE_DOCUMENTS or entries >= TREE_ENTRIES:
                yield grow_tree(vectors(waiting), roots, scratch)
                waiting, rows, entries = [], 0, 0
        if rows:
            yield grow_tree(vectors(waiting), roots, scratch)

    def vectors(batches: list[pa.RecordBatch]) -> Vectors:
        table = pa.Table.from_batches(batches).combine_chunks()
        numbers = table["numbers"].combine_chunks()
        sizes = numbers.value_lengths().to_numpy()
        counts = table["counts"].combine_chunks().flatten().to_numpy()
        of_length = 75 + 25 * table["n_words"].to_numpy() * documents // total_words
        values = 1_000_000_000 * counts // (1000 * counts + 12 * np.repeat(of_length, sizes))
        return Vectors(table["doc_id"].fill_null(NO_ID).to_numpy(), np.cumsum(sizes) - sizes, numbers.flatten().to_numpy(),
                       values)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [BestDocuments(k) for _ in block.queries]
        weighted, scaled = np.zeros(len(weights), np.int64), np.zeros(len(weights))
        for tree in trees(batches):
            for (_, numbers, counts), best in zip(block.queries, found):
                if len(numbers):
                    weighted[numbers], scaled[numbers] = counts * weights[numbers], counts * roots[numbers]
                    search_tree(tree, weighted, scaled, float(np.linalg.norm(scaled[numbers])), best)
                    weighted[numbers], scaled[numbers] = 0, 0
        for query, ((item, *_), best) in enumerate(zip(block.queries, found)):
            n = len(best.ids)
            if n:
                ids = pa.array(best.ids, mask=best.ids == NO_ID)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([query] * n, pa.int64()), pa.array([item] * n, pa.int64()), ids, pa.array(best.scores)],
                    ["query", "item_id", "doc_id", "score"])
    return find


def _search_block(docs: DataFrame, block: QueryBlock, k: int) -> DataFrame:
    spark, path = docs.sparkSession, work_dir(docs.sparkSession, "search_words")
    (docs.select("doc_id", F.col("text").cast("binary").alias("text"))
     .mapInArrow(_count_words(block.numbers), "doc_id long, n_words long, numbers array<long>, counts array<long>")
     .write.parquet(path))
    counted = spark.read.parquet(path)
    documents, total_words = counted.agg(F.count("*"), F.coalesce(F.sum("n_words"), F.lit(1))).first()
    holders = np.zeros(len(block.numbers), np.int64)
    for number, n in counted.select(F.explode("numbers").alias("number")).groupBy("number").count().collect():
        holders[number] = n
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in holders], np.int64)
    return counted.where(F.size("numbers") > 0).mapInArrow(
        _searcher(block, weights, documents, total_words, k), "query long, item_id long, doc_id long, score long")


def search(docs: DataFrame, queries: DataFrame, k: int = 20, id_column: str = "item_id") -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents (``doc_id, text``) for each query (id and ``text``)."""
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    result = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in query_blocks(queries, id_column):
        ranked = _search_block(docs, block, k).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        result = result.unionByName(ranked.select("item_id", "rank", "doc_id", "score"))
    return result
