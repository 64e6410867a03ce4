"""Packing tokenised documents into as few fixed-size training sequences as possible.

``pieces`` tokenises the documents, ends each with a separator and cuts those longer than a sequence. ``pack`` then
places every piece. Only the number of pieces of each length matters for the plan, so the driver sees a table of at
most ``capacity`` lengths and counts, whatever the size of the corpus:

- The sums of one, two and three available lengths are looked up for the exact rest of the longest open piece, and a
  combination that fills the sequence is used as often as its lengths are available.
- What finds no exact complement is placed best-fit: the longest first, into the fullest sequence that still takes it.

Pieces of one length are interchangeable. Each gets a running number within its length from counts per block of
documents, and the plan says which sequence and offset that number has. No group of pieces is gathered anywhere.

Null and empty texts are documents of one separator. An empty table gives an empty result.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.byte_bpe import pre_token_splitter
from tidemark.llm.word_blocks import texts_in_parts
from tidemark.session import work_dir

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, block string, nth long"
REMEMBERED_WORDS = 1_200_000
BLOCK_PIECES = 50_000


def _as_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _WordIds(dict):
    """Token ids of pre-tokens as little-endian 32-bit numbers; new ones are encoded and remembered."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        ids = self[word] = _as_bytes(self.tokenizer.encode(word, add_special_tokens=False).ids)
        return ids


@lru_cache(maxsize=1)
def _tokenizer(vocabulary: str) -> Tokenizer:
    return Tokenizer.from_file(vocabulary)


def _encoder(vocabulary: str):
    """A function from a text to its token ids, as bytes of 32-bit numbers.

    It is made anew for each task: the words that it remembers must not outlive the task in a Python process that
    Spark uses again.
    """
    tokenizer = _tokenizer(vocabulary)
    special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
    markers = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
    words, ids = pre_token_splitter(), _WordIds(tokenizer)

    def plain(text: str) -> bytes:
        return b"".join(map(ids.__getitem__, words(text)))

    def encode(text: str) -> bytes:
        if markers is None or not markers.search(text):
            return plain(text)
        return b"".join(_as_bytes([special[part]]) if part in special else plain(part) for part in markers.split(text))

    return encode


def pieces(docs: DataFrame, vocabulary: str, capacity: int, separator: int = 0) -> DataFrame:
    """One row per piece of a document: where it starts, its length, the CRC-32 of its ids.

    A document that fits a sequence is one piece. A longer one is cut so that all pieces but the first are full.
    ``nth`` numbers the pieces of equal length within a ``block`` of neighbouring documents. Blocks get new names each time,
    so the rows must be stored before use. Repeated rows and rows without ``doc_id`` are documents of their own.
    """
    end = _as_bytes([separator])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(vocabulary)
        rows, seen, block = [], np.zeros(capacity + 1, np.int64), None

        def table() -> pa.RecordBatch:
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "block", "nth"]
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

        for doc_id, text in texts_in_parts(batches):
            ids = encode(text or "") + end
            n, start, piece = len(ids) // 4, 0, 0
            stop = n % capacity or min(n, capacity)
            while start < n:
                crc = zlib.crc32(memoryview(ids)[4 * start:4 * stop])
                block = block or uuid.uuid4().hex
                rows.append((doc_id, piece, start, stop - start, crc, block, int(seen[stop - start])))
                seen[stop - start] += 1
                start, stop, piece = stop, stop + capacity, piece + 1
            if len(rows) >= BLOCK_PIECES:
                yield table()
                rows, seen, block = [], np.zeros(capacity + 1, np.int64), None
        if rows:
            yield table()

    return docs.select("doc_id", "text").mapInArrow(cut, PIECE_SCHEMA)


def plan(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """How to fill the sequences: (lengths in a sequence, number of such sequences), given the pieces per length."""
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    filled: list[tuple[tuple[int, ...], int]] = []

    def use(lengths: tuple[int, ...]) -> None:
        """Take the combination as often as all its lengths are available."""
        times = min(int(left[x]) // lengths.count(x) for x in lengths)
        for x in lengths:
            left[x] -= times
        filled.append((lengths, times))

    def pair(total: int) -> tuple[int, int] | None:
        """Two available lengths with the given sum, the most unequal first."""
        if total < 2:
            return None
        low = np.arange(1, total // 2 + 1)
        good = (left[low] > 0) & (left[total - low] > 0) & ((low * 2 != total) | (left[low] > 1))
        return (total - int(low[good.argmax()]), int(low[good.argmax()])) if good.any() else None

    def complement(gap: int) -> tuple[int, ...] | None:
        """One, two or three available lengths whose sum is exactly the gap."""
        if left[gap]:
            return (gap,)
        if two := pair(gap):
            return two
        for first in (np.flatnonzero(left[:gap - 1]) if gap > 2 else [])[::-1]:
            left[first] -= 1
            two = pair(gap - int(first))
            left[first] += 1
            if two:
                return (int(first), *two)
        return None

    if left[capacity]:
        use((capacity,))
    rest: dict[int, int] = {}
    for length in range(capacity - 1, 0, -1):
        while left[length]:
            left[length] -= 1  # the piece itself is not available to its own gap
            found = complement(capacity - length)
            left[length] += 1
            if not found:
                rest[length], left[length] = int(left[length]), 0
            else:
                use((length, *found))
    return filled + _best_fit(rest, capacity)


def _best_fit(rest: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Longest first, each into the fullest open sequence that takes it; equal sequences are handled together."""
    open_by_gap: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    gaps: list[int] = []

    def put(lengths: tuple[int, ...], times: int) -> None:
        gap = capacity - sum(lengths)
        if gap not in open_by_gap:
            open_by_gap[gap] = []
            insort(gaps, gap)
        open_by_gap[gap].append((lengths, times))

    for length, count in sorted(rest.items(), reverse=True):
        while count:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                each = min(capacity // length, count)
                put((length,) * each, count // each)
                count %= each
                continue
            lengths, times = open_by_gap[gaps[at]].pop()
            gap = gaps[at]
            if not open_by_gap[gap]:
                del open_by_gap[gap], gaps[at]
            each = min(gap // length, count)
            used = min(times, count // each)
            if times > used:
                put(lengths, times - used)
            put(lengths + (length,) * each, used)
            count -= used * each
    return [group for groups in open_by_gap.values() for group in groups]


def _places(filled: list[tuple[tuple[int, ...], int]], capacity: int) -> dict[int, np.ndarray]:
    """Per length: columns of (first number, first sequence, offset), ordered by the first number."""
    taken, places, sequence = [0] * (capacity + 1), {}, 0
    for lengths, times in filled:
        offset = 0
        for length in lengths:
            places.setdefault(length, []).append((taken[length], sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    return {length: np.array(rows, np.int64).T for length, rows in places.items()}


def pack(cut: DataFrame, capacity: int) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to the rows of ``pieces``, which must be stored, not computed anew."""
    per_block = cut.groupBy("length", "block").count()
    counts = {r["length"]: r["n"] for r in per_block.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    places = _places(plan(counts, capacity), capacity)
    before = per_block.select(
        "length", "block",
        (F.sum("count").over(Window.partitionBy("length").orderBy("block")) - F.col("count")).alias("before"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = batch.column("length").to_numpy(), batch.column("number").to_numpy()
            sequence, offset = np.empty_like(number), np.empty_like(number)
            for one in np.unique(length):
                rows = np.flatnonzero(length == one)
                first, first_sequence, at = places[int(one)]
                k = np.searchsorted(first, number[rows], side="right") - 1
                sequence[rows], offset[rows] = first_sequence[k] + number[rows] - first[k], at[k]
            kept = batch.drop_columns(["number"])
            yield kept.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    numbered = cut.join(before, ["length", "block"]).select(*columns, (F.col("before") + F.col("nth")).alias("number"))
    return numbered.mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int) -> DataFrame:
    """Tokenise, cut and pack the documents. The pieces, without their ids, are stored in the shared work folder."""
    spark = docs.sparkSession
    path = work_dir(spark, "packing")
    pieces(docs, vocabulary, capacity).write.parquet(path)
    return pack(spark.read.schema(PIECE_SCHEMA).parquet(path), capacity)
