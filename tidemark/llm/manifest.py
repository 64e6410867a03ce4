"""A Merkle manifest of a document table: one root that vouches for every row, and a proof for each.

Each row is a leaf, the SHA-256 of its fields. The leaves of a language, in order of ``doc_id``, form a tree: two
neighbours become one node, a last single one is hashed alone, until one node is left. The roots of the languages, in
order of ``lang``, form one more tree, whose root is that of the manifest. Nodes are hashed as lower-case hex text.

The trees are stored in the van Emde Boas layout. A tree is cut at half its height: each aligned subtree of the lower half
is one stored block, and the roots of the blocks are the leaves of the upper half, which is stored the same way. Inside a
block the same cut is made again and again, so the nodes on the way from a leaf to the root lie in few stretches of
memory, whatever the cache size. ``address`` finds a node by arithmetic alone; building and the search for siblings both
use it. A task holds one block, of at most 2 ** 16 leaves, so a language may have any share of the rows.

Odd rows: null fields differ from empty ones. Rows without ``lang`` are a tree of their own, before all others. Rows that
share a ``doc_id`` are ordered by leaf, equal rows count each, and rows without ``doc_id`` come first. Other columns are
not covered. An empty table has no root.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
MAX_HEIGHT = 16
WAYS = "tree string, position long, way array<string>"
PROOF = ("doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, "
         "verified boolean")
BLOCK = "tree string, size long, position long, digest string, nodes binary"


@dataclass(frozen=True)
class Manifest:
    """Where a manifest is stored, and the heights of its blocks, from the leaves up."""

    folder: str
    heights: tuple[int, ...]
    top_heights: tuple[int, ...]


def leaf() -> Column:
    """The digest of a row: each field as its size in bytes, a colon and its value, or as ``-`` where it is null."""
    def field(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*[field(name) for name in FIELDS]), 256)


def address(levels: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Places of the nodes ``index`` at ``depth`` (0: root) in the layout of a whole tree with ``levels`` levels."""
    place = np.zeros(len(index), np.int64)
    while levels > 1:
        top = levels // 2
        if depth < top:
            levels = top
            continue
        levels, depth = levels - top, depth - top
        place += (1 << top) - 1 + (index >> depth) * ((1 << levels) - 1)
        index = index & ((1 << depth) - 1)
    return place


def _hash(*parts: bytes) -> bytes:
    return sha256(b"".join(parts)).hexdigest().encode()


def _block_builder(height: int) -> Callable[[pa.Table], pa.Table]:
    def build(rows: pa.Table) -> pa.Table:
        """One row for a block of leaves: its root as ``digest`` and all its nodes."""
        rows = rows.sort_by("position")
        size, position = rows["size"][0].as_py(), rows["position"][0].as_py() >> height
        only_block = size <= 1 << height
        row = [d.encode() for d in rows["digest"].to_pylist()]
        nodes = np.zeros((2 << height) - 1, "S64")
        nodes[address(height + 1, height, np.arange(len(row)))] = row
        for depth in range(height - 1, -1, -1):
            if only_block and len(row) == 1:
                break
            row = [_hash(*row[i:i + 2]) for i in range(0, len(row), 2)]
            nodes[address(height + 1, depth, np.arange(len(row)))] = row
        return pa.table({"tree": [rows["tree"][0].as_py()], "size": [-(-size >> height)], "position": [position],
                         "digest": [row[0].decode()], "nodes": [nodes.tobytes()]})
    return build


def _siblings(nodes: bytes, height: int, index: np.ndarray) -> list[list[bytes]]:
    """For each level from the leaves up, what each leaf's way to the block's root is hashed with.

    ``<`` and a digest stand for a sibling on the left, ``>`` and a digest for one on the right, ``=`` for a node that is
    hashed alone. Above the root of the tree there is nothing.
    """
    stored, levels = np.frombuffer(nodes, "S64"), []
    for depth in range(height, 0, -1):
        sibling = stored[address(height + 1, depth, index ^ 1)]
        parent = stored[address(height + 1, depth - 1, index >> 1)]
        sides = np.where(index & 1, b"<", b">")
        steps = np.where(sibling == b"", b"=", np.char.add(sides, sibling))
        levels.append(np.where(parent == b"", b"", steps).tolist())
        index = index >> 1
    return levels


def _climb(node: bytes, step: bytes) -> bytes:
    if not step:
        return node
    return _hash(step[1:], node) if step[:1] == b"<" else _hash(node, step[1:])


def _with_positions(leaves: DataFrame, folder: str, *order: str) -> DataFrame:
    """``leaves`` with their position in ``tree`` by ``order`` and the tree's ``size``; no task sorts a whole tree."""
    keys = ["tree", *order]
    (leaves.repartitionByRange(*keys).sortWithinPartitions(*keys)
     .withColumn("place", F.monotonically_increasing_id()).write.parquet(f"{folder}/sorted"))
    placed = leaves.sparkSession.read.parquet(f"{folder}/sorted").withColumn("part", F.shiftright("place", 33))
    parts = placed.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"),
                         F.sum("rows").over(tree).alias("size"))
    return placed.join(parts, ["tree", "part"]).withColumn("position", F.col("place") + F.col("shift")).drop(
        "place", "part", "shift")


def _grow(leaves: DataFrame, folder: str) -> tuple[int, ...]:
    """Stores the blocks of all trees, half the remaining height at a time; the heights of the blocks."""
    spark, heights = leaves.sparkSession, []
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while largest > 1 or not heights:
        remaining = max(largest - 1, 1).bit_length()
        height = min(MAX_HEIGHT, -(-remaining // 2) if not heights or remaining > MAX_HEIGHT else remaining)
        path = f"{folder}/level={len(heights)}"
        (leaves.select("tree", "size", "position", "digest").groupBy("tree", F.shiftright("position", height))
         .applyInArrow(_block_builder(height), BLOCK).write.parquet(path))
        leaves = spark.read.parquet(path)
        heights.append(height)
        largest = -(-largest >> height)
    return tuple(heights)


def _spread_ways(height: int) -> Callable:
    """For a block and the way above its root, the way above each of its leaves."""
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in batch.to_pylist():
                stored = np.frombuffer(b["nodes"], "S64")
                index = np.flatnonzero(stored[address(height + 1, height, np.arange(1 << height))] != b"")
                ways = [[s.decode() for s in steps if s] + b["way"]
                        for steps in zip(*_siblings(b["nodes"], height, index))]
                yield pa.RecordBatch.from_pydict({
                    "tree": [b["tree"]] * len(index), "position": (b["position"] << height) + index,
                    "way": pa.array(ways, pa.list_(pa.string()))})
    return spread


def _lowest_blocks(ways: DataFrame, folder: str, heights: tuple[int, ...]) -> DataFrame:
    """The lowest blocks of the trees in ``folder``, each with the way above its root.

    ``ways`` has the way above the root of each tree. What a node is hashed with on the way up is listed from below.
    """
    ways = ways.withColumn("position", F.lit(0).cast("long"))
    for level in range(len(heights) - 1, -1, -1):
        blocks = ways.sparkSession.read.parquet(f"{folder}/level={level}").select("tree", "position", "nodes")
        ways = blocks.join(ways, ["tree", "position"])
        if level:
            ways = ways.mapInArrow(_spread_ways(heights[level]), WAYS)
    return ways


def build(docs: DataFrame, folder: str) -> Manifest:
    """Stores the manifest of ``docs`` in ``folder``, which must be shared by all machines and not hold one yet."""
    spark = docs.sparkSession
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))  # the order of languages, null first
    docs.select("doc_id", tree.alias("tree"), leaf().alias("digest")).write.parquet(f"{folder}/leaves")
    entries = _with_positions(spark.read.parquet(f"{folder}/leaves"), folder, "doc_id", "digest")
    entries.write.parquet(f"{folder}/entries")
    heights = _grow(spark.read.parquet(f"{folder}/entries"), f"{folder}/languages")
    roots = spark.read.parquet(f"{folder}/languages/level={len(heights) - 1}").select(
        F.lit("all").alias("tree"), F.col("tree").alias("language"), "digest")
    _with_positions(roots, f"{folder}/top", "language").write.parquet(f"{folder}/top/entries")
    return Manifest(folder, heights, _grow(spark.read.parquet(f"{folder}/top/entries"), f"{folder}/top"))


def roots(spark: SparkSession, manifest: Manifest) -> DataFrame:
    """``tree, lang, subroot, root``: the root of each language's tree, and the one of the manifest."""
    top = spark.read.parquet(f"{manifest.folder}/top/level={len(manifest.top_heights) - 1}")
    languages = spark.read.parquet(f"{manifest.folder}/top/entries")
    return languages.join(top.select("tree", F.col("digest").alias("root")), "tree").select(
        F.col("language").alias("tree"), F.when(F.col("language") != "", F.substring("language", 2, 2**31 - 1)).alias("lang"), F.col("digest").alias("subroot"),
        "root")


def _numbered(rows: DataFrame, digest: str) -> DataFrame:
    """Rows told apart by ``key`` and ``copy``, also where they share an id or have none."""
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit("-"))
    return rows.withColumn("key", key).withColumn(
        "copy", F.row_number().over(Window.partitionBy("key").orderBy(digest)))


def _prover(height: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def prove(entries: pa.Table, blocks: pa.Table) -> pa.Table:
        block = blocks.to_pylist()[0]
        index = entries["position"].to_numpy() & ((1 << height) - 1)
        levels = _siblings(block["nodes"], height, index)
        way = [s.encode() for s in block["way"]]
        above = b"".join(s[1:] for s in way)
        proofs = [_hash(*[s[1:] for s in steps], above).decode() for steps in zip(*levels)]
        found = {None: None}

        def root_from(node: bytes | None) -> str | None:
            if node not in found:
                top = node
                for step in way:
                    top = _climb(top, step)
                found[node] = top.decode()
            return found[node]

        nodes = [d and d.encode() for d in entries["presented"].to_pylist()]
        for steps in levels:
            nodes = [node and _climb(node, step) for node, step in zip(nodes, steps)]
        folded = [root_from(node) for node in nodes]
        n = len(entries)
        return pa.table({
            "doc_id": entries["doc_id"], "leaf": entries["digest"], "subroot": [block["subroot"]] * n,
            "root": [block["root"]] * n, "proof_sha256": proofs, "folded_root": pa.array(folded, pa.string()),
            "verified": [f == block["root"] for f in folded]})
    return prove


def verify(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """One row for each document of the manifest: its proof, and whether the row of ``docs`` still leads to the root.

    Columns: ``doc_id, leaf, subroot, root``, ``proof_sha256`` (the digest of the siblings, from the leaf up),
    ``folded_root`` (hashed up from the row as it is in ``docs``; null where it is missing) and ``verified``.
    """
    spark = docs.sparkSession
    entries = _numbered(spark.read.parquet(f"{manifest.folder}/entries"), "digest")
    presented = _numbered(docs.select("doc_id", leaf().alias("presented")), "presented").drop("doc_id")
    entries = entries.join(presented, ["key", "copy"], "left").select(
        "doc_id", "tree", "position", "digest", "presented")

    top = f"{manifest.folder}/top"
    whole = spark.createDataFrame([("all", [])], "tree string, way array<string>")
    ways = _lowest_blocks(whole, top, manifest.top_heights).mapInArrow(_spread_ways(manifest.top_heights[0]), WAYS)
    languages = spark.read.parquet(f"{top}/entries").join(ways, ["tree", "position"]).select(
        F.col("language").alias("tree"), "way")
    blocks = _lowest_blocks(languages, f"{manifest.folder}/languages", manifest.heights).join(
        roots(spark, manifest).select("tree", "subroot", "root"), "tree")
    height = manifest.heights[0]
    return (entries.groupBy("tree", F.shiftright("position", height))
            .cogroup(blocks.groupBy("tree", "position")).applyInArrow(_prover(height), PROOF))
