"""Rows of local change stores (SQLite ``records`` tables) turned into extracted records.

The store rows arrive as a table ``(id, db_file, project_id, entity, local_id,
payload_json, created_at, updated_at, source, captured_at, metadata_json,
deleted_at)``, all text. An incremental run keeps rows updated strictly after a
cursor (tombstones included), derives the source name from the project id and
wraps the row metadata and the parsed payload into one JSON object. Rows with
malformed JSON are reported, not returned. Everything is a narrow projection.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.json import is_object, parse
from tidemark.functions.keys import slug_identifier
from tidemark.functions.time import parse_iso_instant



def _checked(rows: DataFrame, cursor=None) -> DataFrame:
    updated = parse_iso_instant(F.col("updated_at"))
    kept = rows if cursor is None else rows.where(updated > F.lit(cursor).cast("timestamp"))
    payload = parse(F.col("payload_json"))
    meta_text = F.col("metadata_json")
    meta_empty = meta_text.isNull() | (meta_text == "")
    meta = F.when(meta_empty, F.parse_json(F.lit("{}"))).otherwise(parse(meta_text))
    problems = F.filter(F.array(
        F.when(payload.isNull(), F.lit("payload_json")),
        F.when(~meta_empty & ~is_object(parse(meta_text)), F.lit("metadata_json")),
    ), lambda x: x.isNotNull())
    return kept.select("*", payload.alias("_payload"), meta.alias("_meta"), problems.alias("_problems"))


def change_record_rejects(rows: DataFrame, cursor=None) -> DataFrame:
    """Rows with malformed payload or metadata JSON, naming the row and the bad field."""
    c = _checked(rows, cursor)
    return c.where(F.size("_problems") > 0).select("db_file", "id", F.explode("_problems").alias("field"))


def import_change_records(rows: DataFrame, cursor=None) -> DataFrame:
    """Extracted records of the store rows updated after ``cursor`` (None means all rows)."""
    return _records(rows, cursor).drop("updated_at", "deleted_at")


def merge_change_stores(rows: DataFrame) -> DataFrame:
    """The current state of every record over all stores: the copy with the latest update, unless that is deleted.

    An unreadable ``updated_at`` counts as the earliest. At a tie a deleted copy wins, then the greatest ``db_file``.
    ``stores`` counts the copies, ``stale`` those with an earlier update. Copies with equal updates are reduced first, so
    a record that all stores hold never meets in one task.
    """
    record, updated = ["source", "entity", "id"], parse_iso_instant("updated_at")
    deleted = F.coalesce(F.col("deleted_at") != "", F.lit(False))
    copies = _records(rows).select(*record, F.struct(updated.alias("updated_at"), deleted.alias("deleted"), "db_file", "payload").alias("copy"))
    by_update = copies.groupBy(*record, "copy.updated_at").agg(F.max("copy").alias("copy"), F.count("*").alias("copies"))
    merged = by_update.groupBy(*record).agg(
        F.max(F.struct("copy", "copies")).alias("last"), F.sum("copies").alias("stores"))
    return merged.where("NOT last.copy.deleted").select(
        *record, "last.copy.db_file", "last.copy.updated_at", "last.copy.payload", "stores",
        (F.col("stores") - F.col("last.copies")).alias("stale"))


def _records(rows: DataFrame, cursor=None) -> DataFrame:
    c = _checked(rows, cursor).where(F.size("_problems") == 0)
    record = F.struct(
        F.col("id"), F.col("project_id"), F.col("local_id"), F.col("source"), F.col("captured_at"),
        F.col("_meta").alias("metadata"),
        F.col("created_at"), F.col("updated_at"), F.col("deleted_at"),
    )
    payload = F.to_json(F.struct(record.alias("record"), F.col("_payload").alias("payload")),
                        {"ignoreNullFields": "false"})
    return c.select(
        "db_file", "id",
        slug_identifier(F.col("project_id")).alias("source"),
        "entity",
        F.col("id").alias("source_record_id"),
        F.lit(None).cast("timestamp").alias("observed_at"),
        payload.alias("payload"), "updated_at", "deleted_at",
    )


# The per-file reader below travels to the executors by value, so workers need only the standard library
# and pandas, not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STORE_COLUMNS = ["id", "project_id", "entity", "local_id", "payload_json", "created_at", "updated_at", "source",
                 "captured_at", "metadata_json", "deleted_at"]
STORE_SCHEMA = "db_file string, " + ", ".join(f"{c} string" for c in STORE_COLUMNS)


def _read_store_batches(batches):
    import sqlite3

    import pandas as pd

    for batch in batches:
        frames = []
        for path, content in zip(batch["path"], batch["content"]):
            con = sqlite3.connect(":memory:")
            try:
                con.deserialize(bytes(content))
                cols = ", ".join(f"CAST({c} AS TEXT) AS {c}" for c in STORE_COLUMNS)
                frame = pd.read_sql_query(f"SELECT {cols} FROM records", con)
            finally:
                con.close()
            frame.insert(0, "db_file", path)
            frames.append(frame)
        if frames:
            yield pd.concat(frames, ignore_index=True)


def read_change_stores(spark, path_glob: str) -> DataFrame:
    """Rows of the ``records`` table of every SQLite store file matching ``path_glob``, soft-deleted rows included.

    Each file is read by one task, in memory (no temporary files), and its rows are returned as text, like
    the store rows table the import expects. Spark spreads the files over the cluster.
    """
    files = spark.read.format("binaryFile").load(path_glob).select("path", "content")
    return files.mapInPandas(_read_store_batches, STORE_SCHEMA).select("id", "db_file", *STORE_COLUMNS[1:])
