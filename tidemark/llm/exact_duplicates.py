"""Exact duplicates by merging sorted runs of text digests in a tree.

Every partition first turns its documents into a run: one row per digest with the smallest document id and the number
of copies, in digest order. Then runs are exchanged and merged, ``FAN_IN`` neighbours at a time, until one run is
left for each slice of the digest space; each merge keeps the smallest id. A text that fills a third of the table is
one row per run from the first step on, and no task ever holds more than its slice.

Texts are equal when they are the same after each stretch of ASCII white space is replaced by one space. Null counts
as empty. Of equal texts the one with the smallest ``doc_id`` stays; a row without ``doc_id`` stays only when none
of its copies has one. The SHA-256 of the text decides equality, so a row's digest is also its proof.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
FAN_IN = 16
RUN = "slice int, run int, text_sha256 string, keep_id long, group_size long"


def text_digest(text):
    """SHA-256 of a text column with white space made uniform."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " "), 256)


def _merge_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by slice, run, digest and id, one row per digest: the first id, the sum of the sizes."""
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch] if last is None else [last, batch]).combine_chunks()
        keys = [rows.column(c) for c in ("slice", "run", "text_sha256")]
        differs = np.zeros(rows.num_rows - 1, bool)
        for key in keys:
            differs |= pc.not_equal(key.slice(1), key.slice(0, rows.num_rows - 1)).to_numpy(zero_copy_only=False)
        first = np.concatenate([[0], np.flatnonzero(differs) + 1])
        sizes = np.add.reduceat(rows.column("group_size").to_numpy(), first)
        merged = rows.take(pa.array(first)).set_column(4, rows.schema.field(4), pa.array(sizes)).combine_chunks()
        *_, whole = merged.to_batches()
        last = whole.slice(whole.num_rows - 1)
        if whole.num_rows > 1:
            yield whole.slice(0, whole.num_rows - 1)
    if last is not None:
        yield last


def _merge(runs: DataFrame) -> DataFrame:
    order = ["slice", "run", "text_sha256", F.col("keep_id").asc_nulls_last()]
    return runs.sortWithinPartitions(*order).mapInArrow(_merge_sorted, RUN)


def merged_runs(digests: DataFrame, partitions: int, slices: int) -> DataFrame:
    """One row per distinct digest of (doc_id, text_sha256): smallest id and number of copies.

    ``partitions`` is the number of runs at the start, ``slices`` the number of ranges of the digest space.
    """
    width = -(-(16 ** 6) // slices)
    slice_of = F.floor(F.conv(F.substring("text_sha256", 1, 6), 16, 10).cast("long") / width).cast("int")
    runs = _merge(digests.select(slice_of.alias("slice"), F.spark_partition_id().alias("run"), "text_sha256",
                                 F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size")))
    while partitions > 1:
        partitions = -(-partitions // FAN_IN)
        runs = _merge(runs.withColumn("run", F.floor(F.col("run") / FAN_IN).cast("int"))
                      .repartition(slices * min(partitions, FAN_IN), "slice", "run"))
    return runs.select("text_sha256", "keep_id", "group_size")


def _kept_ids(docs: DataFrame) -> DataFrame:
    slices = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    digests = docs.select("doc_id", text_digest(F.col("text")).alias("text_sha256"))
    return merged_runs(digests, docs.rdd.getNumPartitions(), slices)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Every document with the id of the row that stays for its text, and whether it is that row."""
    digests = docs.select("doc_id", text_digest(F.col("text")).alias("text_sha256"))
    return (digests.join(_kept_ids(docs), "text_sha256")
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256"))


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents with all their columns, one row for each text.

    Texts are dealt out by document id and digest together, so the copies of a common text spread over all tasks.
    Repeated rows, and rows without ``doc_id`` that share a text, are reduced to one before they move.
    """
    # An id as text, so that a missing one is a value of its own and the join needs no other order than the step before.
    owner = F.coalesce(F.col("owner_id").cast("string"), F.lit(""))
    rows = (docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("owner_id"),
                        text_digest(F.col("text")).alias("text_sha256"))
            .withColumn("owner", owner).dropDuplicates(["owner", "text_sha256"]))
    kept = _kept_ids(docs).withColumnRenamed("keep_id", "owner_id").select(owner.alias("owner"), "text_sha256")
    return rows.join(kept, ["owner", "text_sha256"], "left_semi").select("doc.*")
