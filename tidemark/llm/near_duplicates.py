"""Near-duplicate documents: groups linked by the Jaccard similarity of their word shingles.

The join is exact: every two documents whose sets of five-word shingles are at least as similar as ``SIMILAR`` per
cent are linked, whatever their order, size or number. It goes from cheap, wide tests to exact, narrow ones.

1. Documents with equal sets are one from here on.
2. Large sets are divided into segments by shingle hash. If two sets are similar enough, so is at least one pair of
   their segments, so only sets of bounded size have to be compared.
3. Two similar segments share a shingle among their first few in any fixed order. The order puts shingles that are
   frequent in the corpus last, so that passages which many documents share bring few documents together.
4. Documents that meet at such a shingle are joined by a signature tree. Its leaves hold bitmaps of the shingles, its
   nodes the bitmaps combined by OR and the range of sizes. Two nodes are followed only while the greatest overlap
   that their members could have is enough, and not all members are connected yet.
5. What is connected so far forms groups that no similar pair crosses. Within each group the same traversal compares
   the documents' full sets.

A group with more than ``CELL`` members or ``CELL_SHINGLES`` shingles is dealt into parts, and each pair of parts is
compared by itself. A task holds the shingles of one pair of parts and never their texts, so its memory is bounded by
these two numbers and the longest document.

A text with fewer than five words is one shingle. Null and empty texts have none and are linked with nothing. Rows that
repeat a ``doc_id`` count as one document. A row without ``doc_id`` takes the component of a document with an equal
set, or none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.shingles import mix, window_hashes, word_hashes
from tidemark.llm.texts import LOWER_ASCII
from tidemark.session import work_dir

SIMILAR = 80
SHINGLE_WORDS = 5
SEGMENT = 256
BITS = 512
CELL = 20_000
CELL_SHINGLES = 8_000_000  # of eight bytes each
LEAF = 32
SMALL_ROWS = 1_000_000  # of at most three numbers each
COUNTERS = 1 << 20
SLICES = 256

SIGNATURES = ("doc_id long, n_shingles long, set_id binary, keys array<long>, segments array<int>, sizes array<int>, "
              "bitmaps array<binary>")


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the text's five-word shingles, in lower case."""
    return np.unique(_shingles(text))


def _shingles(text: str | None) -> np.ndarray:
    return window_hashes(word_hashes((text or "").encode().translate(LOWER_ASCII).split()), SHINGLE_WORDS)


def least_overlap(sizes):
    """The fewest common elements that make two sets with this sum of sizes similar."""
    return -(-SIMILAR * sizes // (100 + SIMILAR))


def _counter(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(44)).astype(np.int64)


def shingle_levels(docs: DataFrame) -> np.ndarray:
    """How frequent the shingles of each counter are, over all documents: 0 for usual, more for more frequent.

    Hashes share a fixed number of counters, so the result has the same size for any corpus.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for part in range(0, batch.num_rows, 1000):
                hashes = [_shingles(text) for text in batch.column(0).slice(part, 1000).to_pylist()]
                total += np.bincount(_counter(np.concatenate(hashes)), minlength=COUNTERS)
        slices = [part.astype("<i8").tobytes() for part in np.split(total, SLICES)]
        yield pa.RecordBatch.from_arrays([pa.array(range(SLICES), pa.int32()), pa.array(slices)], names=["slice", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(*(c.to_pylist() for c in batch.columns)):
                totals[part] = totals.get(part, 0) + np.frombuffer(counts, "<i8")
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()),
                                          pa.array([t.tobytes() for t in totals.values()], pa.binary())],
                                         names=["slice", "counts"])

    schema = "slice int, counts binary"
    rows = docs.select("text").mapInArrow(count, schema).repartition("slice").mapInArrow(add, schema).collect()
    totals = np.zeros((SLICES, COUNTERS // SLICES), np.int64)
    for row in rows:
        totals[row["slice"]] = np.frombuffer(row["counts"], "<i8")
    totals = totals.ravel()
    usual = totals.mean()
    return np.where(totals > usual + 6 * np.sqrt(usual) + 2, np.log2(np.maximum(totals, 1)), 0).astype(np.uint8)


def _segment_counts(size: int) -> set[int]:
    """Numbers of segments in which a set of this size meets similar sets: by its own size and by a larger one's."""
    return {1 << max(0, (n - 1) // SEGMENT).bit_length() for n in (size, size * 100 // SIMILAR)}


def _signature(hashes: np.ndarray, levels: np.ndarray) -> tuple:
    """Keys under which a set meets similar ones, the segment of each key, and the segments' sizes and bitmaps."""
    keys, segments, sizes, bitmaps, before = [], [], [], [], 0
    level = levels[_counter(hashes)]
    bit = ((hashes >> np.uint64(20)) & np.uint64(BITS - 1)).astype(np.int64)
    for count in _segment_counts(len(hashes)):
        segment = (hashes & np.uint64(count - 1)).astype(np.int64)
        size = np.bincount(segment, minlength=count)
        order = np.lexsort((hashes, level, segment))
        place = np.arange(len(hashes)) - (np.cumsum(size) - size)[segment[order]]
        first = order[place <= (size - -(-SIMILAR * size // 100))[segment[order]]]
        keys.append(mix(hashes[first] ^ np.uint64(count)))
        segments.append(segment[first] + before)
        bits = np.zeros((count, BITS), bool)
        bits[segment, bit] = True
        sizes.append(size)
        bitmaps += [row.tobytes() for row in np.packbits(bits, axis=1)]
        before += count
    return np.concatenate(keys).view(np.int64), np.concatenate(segments), np.concatenate(sizes), bitmaps


def signatures(docs: DataFrame, levels: np.ndarray) -> DataFrame:
    """Per document: size and digest of its shingle set, and what is needed to find similar ones."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_id", pa.binary()),
                            ("keys", pa.list_(pa.int64())), ("segments", pa.list_(pa.int32())),
                            ("sizes", pa.list_(pa.int32())), ("bitmaps", pa.list_(pa.binary()))])
        for batch in batches:
            for part in range(0, batch.num_rows, 1000):
                rows = []
                for doc_id, text in zip(*(c.to_pylist() for c in batch.slice(part, 1000).columns)):
                    hashes = shingle_set(text)
                    rows.append((doc_id, len(hashes), xxhash.xxh3_128_digest(hashes.tobytes()), *_signature(hashes, levels))
                                if len(hashes) else (doc_id, 0, None, [], [], [], []))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(sign, SIGNATURES)


class Groups:
    """Union-find over the positions of one table."""

    def __init__(self, count: int):
        self.parent = np.arange(count)

    def find(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def roots(self, positions: np.ndarray) -> np.ndarray:
        roots = self.parent[positions]
        while (self.parent[roots] != roots).any():
            roots = self.parent[roots]
        self.parent[positions] = roots
        return roots


def _may_be_similar(bitmap_a, spare_a, size_a, bitmap_b, spare_b, size_b) -> np.ndarray:
    """Whether the greatest overlap that sizes and bitmaps allow is enough; ``spare`` elements share a set's bits."""
    shared = np.bitwise_count(bitmap_a & bitmap_b).sum(axis=1) + np.minimum(spare_a, spare_b)
    return np.minimum(np.minimum(shared, size_a), size_b) >= least_overlap(size_a + size_b)


def tree_join(sizes: np.ndarray, bitmaps: np.ndarray, similar: Callable[[int, int], bool] | None) -> list[tuple[int, int]]:
    """Links that connect all similar pairs of sets, given their sizes and shingle bitmaps (rows of 64-bit words).

    Without ``similar`` a pair counts as linked when its bitmaps allow it. A pair that is connected already is not
    looked at again, so there are fewer links than sets.
    """
    order = np.lexsort((bitmaps[:, 0], sizes))
    sizes, bitmaps = sizes[order], bitmaps[order]
    spare = sizes - np.bitwise_count(bitmaps).sum(axis=1)  # elements that share a bit with another of their set
    groups, links = Groups(len(order)), []

    # Nodes of the tree, level by level: first and last position, OR of the bitmaps, size range, most spare elements.
    level = np.arange(0, len(order), LEAF)
    levels = [(level, np.bitwise_or.reduceat(bitmaps, level, axis=0), np.minimum.reduceat(sizes, level),
               np.maximum.reduceat(sizes, level), np.maximum.reduceat(spare, level))]
    while len(levels[-1][0]) > 1:
        _, union, low, high, most = levels[-1]
        at = np.arange(0, len(low), 4)
        levels.append((levels[-1][0][at], np.bitwise_or.reduceat(union, at, axis=0), np.minimum.reduceat(low, at),
                       np.maximum.reduceat(high, at), np.maximum.reduceat(most, at)))

    def enough(depth: int, a: int, b: int) -> bool:
        """Whether members of two nodes can overlap enough."""
        _, union, low, high, most = levels[depth]
        shared = int(np.bitwise_count(union[a] & union[b]).sum()) + int(min(most[a], most[b]))
        return min(shared, high[a], high[b]) >= least_overlap(low[a] + low[b])

    def members(depth: int, node: int) -> np.ndarray:
        starts = levels[depth][0]
        return np.arange(starts[node], starts[node + 1] if node + 1 < len(starts) else len(order))

    def compare(a: np.ndarray, b: np.ndarray) -> None:
        for i in a:
            others = b[b > i]
            others = others[groups.roots(others) != groups.find(i)]
            for j in others[_may_be_similar(bitmaps[others], spare[others], sizes[others], bitmaps[i], spare[i], sizes[i])]:
                mine, its = groups.find(i), groups.find(j)
                if mine != its and (similar is None or similar(order[i], order[j])):
                    groups.parent[max(mine, its)] = min(mine, its)
                    links.append((int(order[i]), int(order[j])))

    pairs = [(len(levels) - 1, 0, 0)]
    while pairs:
        depth, a, b = pairs.pop()
        if not enough(depth, a, b):
            continue
        own, others = members(depth, a), members(depth, b)
        roots = groups.roots(np.concatenate([own, others]))
        if (roots == roots[0]).all():
            continue
        if depth == 0:
            compare(own, others)
            continue
        below = len(levels[depth - 1][0])
        pairs += [(depth - 1, x, y) for x in range(4 * a, min(4 * a + 4, below))
                  for y in range(max(x, 4 * b), min(4 * b + 4, below))][::-1]
    return links


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each key, from batches that are sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        differs = np.zeros(batch.num_rows - 1, bool)
        for key in keys:
            values = batch.column(key).to_numpy(zero_copy_only=False)
            differs |= values[1:] != values[:-1]
        cuts = [0, *(np.flatnonzero(differs) + 1).tolist(), batch.num_rows]
        if held and any(held[-1].column(k)[-1] != batch.column(k)[0] for k in keys):
            yield pa.Table.from_batches(held)
            held = []
        for start, stop in zip(cuts, cuts[1:]):
            if start:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, stop - start))
    if held:
        yield pa.Table.from_batches(held)


def _links(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*pairs) if pairs else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Key, cell, document, size and bitmap of sorted rows, in parts that divide no group."""
    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = [batch.column(c).to_numpy() for c in ("key", "cell", "doc_id", "size")]
        bitmaps = np.frombuffer(b"".join(batch.column("bitmap").to_pylist()), np.uint64)
        rows.append(bitmaps.reshape(batch.num_rows, -1))
        if rest is not None:
            rows = [np.concatenate(parts) for parts in zip(rest, rows)]
        others = np.flatnonzero((rows[0] != rows[0][-1]) | (rows[1] != rows[1][-1]))
        cut = others[-1] + 1 if len(others) else 0
        rest = [column[cut:] for column in rows]
        if cut:
            yield [column[:cut] for column in rows]
    if rest is not None:
        yield rest


def _join_at_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Possible links among the segments that share a key. Groups no larger than a leaf are compared side by side."""
    for keys, cells, ids, sizes, bitmaps in _whole_groups(batches):
        starts = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]) | (cells[1:] != cells[:-1])]))
        counts = np.diff(np.concatenate([starts, [len(keys)]]))
        spare = sizes - np.bitwise_count(bitmaps).sum(axis=1)
        links = []
        for count in np.unique(counts[(counts > 1) & (counts <= LEAF)]):
            group = starts[counts == count]
            for i, j in combinations(range(count), 2):
                a, b = group + i, group + j
                good = _may_be_similar(bitmaps[a], spare[a], sizes[a], bitmaps[b], spare[b], sizes[b])
                links.append(np.stack([a[good], b[good]]))
        for start, count in zip(starts[counts > LEAF], counts[counts > LEAF]):
            own = slice(start, start + count)
            links.append(np.array(tree_join(sizes[own], bitmaps[own], None), np.int64).reshape(-1, 2).T + start)
        if links:
            pairs = np.unique(ids[np.concatenate(links, axis=1)], axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["a", "b"])


def _with_shingles(batches: Iterator[pa.RecordBatch], rows: int = 200) -> Iterator[pa.RecordBatch]:
    """Replaces the texts by their sets of shingles, a few rows at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            sets = [shingle_set(text) for text in part.column("text").to_pylist()]
            ends = np.cumsum([0, *map(len, sets)])
            # The ids are copied, as a slice would keep the texts of its batch.
            narrow = {name: pa.array(part.column(name).to_numpy()) for name in ("component", "cell", "doc_id")}
            yield pa.RecordBatch.from_pydict(
                narrow | {"shingles": pa.LargeListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets)))})


def _bit_table(sets: list[np.ndarray]) -> np.ndarray:
    """Bitmaps of the sets, as rows of 64-bit words. The average set decides the width, so that the table takes less
    room than the sets do, however long the longest is."""
    width = 64 << int(np.ceil(sum(map(len, sets)) / len(sets) / 32)).bit_length()
    table = np.zeros((len(sets), width // 8), np.uint8)
    for row, own in zip(table, sets):
        bits = np.zeros(width, bool)
        bits[((own >> np.uint64(20)) & np.uint64(width - 1)).astype(np.int64)] = True
        row[:] = np.packbits(bits)
    return table.view(np.uint64)


def _join_in_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between documents whose full sets are similar."""
    for group in _groups(_with_shingles(batches), ["component", "cell"]):
        ids = group.column("doc_id").to_numpy()
        sets = []
        for column in group.column("shingles").chunks:
            values, ends = column.values.to_numpy(), column.offsets.to_numpy()
            sets += [values[a:b] for a, b in zip(ends, ends[1:])]
        sizes = np.array([len(s) for s in sets])

        def similar(i: int, j: int) -> bool:
            shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            return 100 * shared >= SIMILAR * (sizes[i] + sizes[j] - shared)

        links = tree_join(sizes, _bit_table(sets), similar)
        yield _links([(int(ids[i]), int(ids[j])) for i, j in links])


def _in_cells(rows: DataFrame) -> DataFrame:
    """Adds ``cell`` to rows that know the number of ``parts`` of their group.

    It is 0 for all rows of a group of one part. A larger one has a cell for each pair of its parts, and a row goes to
    the cells of its part.
    """
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    return (rows.withColumn("part", part).withColumn("other", other)
            .withColumn("cell", F.least("part", "other") * F.col("parts") + F.greatest("part", "other"))
            .drop("parts", "part", "other"))


def _groups_in_cells(found: DataFrame, signed: DataFrame) -> DataFrame:
    """The documents of each component with their cells, of which each has a bounded number of shingles."""
    sizes = signed.join(_small_or_shuffled(found.withColumnRenamed("id", "doc_id")), "doc_id").groupBy(
        "doc_id", "component").agg(F.sum("n_shingles").alias("size"))
    group = Window.partitionBy("component")
    parts = F.greatest(F.ceil(F.count("*").over(group) / CELL), F.ceil(F.sum("size").over(group) / CELL_SHINGLES))
    return _in_cells(sizes.select("doc_id", "component", parts.cast("int").alias("parts")))


def _small_or_shuffled(side: DataFrame) -> DataFrame:
    """The stored narrow side of a join, to be sent to all tasks if it has at most ``SMALL_ROWS`` rows."""
    return F.broadcast(side) if side.count() <= SMALL_ROWS else side


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Every document with the size of its shingle set and the smallest ``doc_id`` that links lead to."""
    spark = docs.sparkSession
    path = work_dir(spark, "near_duplicates")
    signatures(docs, shingle_levels(docs)).write.parquet(path)
    signed = spark.read.schema(SIGNATURES).parquet(path)

    sets = signed.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
    copies = signed.join(sets, "set_id").where("doc_id <> first_id").select("doc_id").checkpoint()
    distinct = signed.where("doc_id is not null").join(_small_or_shuffled(copies), "doc_id", "left_anti")
    at_keys = distinct.select("doc_id", F.inline(F.arrays_zip(F.col("keys").alias("key"), F.col("segments").alias("segment"))))
    meeting = _in_cells(at_keys.withColumn("n", F.count("*").over(Window.partitionBy("key"))).where("n > 1")
                        .withColumn("parts", F.ceil(F.col("n") / CELL).cast("int")).drop("n"))
    by_segment = distinct.select("doc_id", F.posexplode(F.arrays_zip("sizes", "bitmaps")).alias("segment", "s")).select(
        "doc_id", "segment", F.col("s.sizes").alias("size"), F.col("s.bitmaps").alias("bitmap"))
    possible = (meeting.join(by_segment, ["doc_id", "segment"])
                .repartition("key", "cell").sortWithinPartitions("key", "cell")
                .mapInArrow(_join_at_keys, "a long, b long"))
    groups = _groups_in_cells(components(possible), signed.select("doc_id", "n_shingles")).checkpoint()
    links = (docs.select("doc_id", "text").join(_small_or_shuffled(groups), "doc_id")
             .repartition("component", "cell").sortWithinPartitions("component", "cell")
             .mapInArrow(_join_in_groups, "a long, b long"))
    found = components(links).withColumnRenamed("id", "first_id")
    return (signed.select("doc_id", "n_shingles", "set_id").join(sets.join(found, "first_id", "left"), "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "first_id", "doc_id").alias("component_id")))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents with all their columns, but of each group of near duplicates only the one with the smallest id."""
    dropped = near_duplicates(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
