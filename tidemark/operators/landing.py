"""Landing extracted records into the raw table.

The steps, all lazy DataFrame transformations:

1. ``envelope_breaches`` checks identifiers, lengths, the payload object and the
   capture time; a breaching record is quarantined, never landed.
2. ``prepare`` defaults the batch id, validates the payload against its entity
   schema (invalid records still land) and computes the content address.
3. ``choose_new`` keeps the first copy (lowest ``input_seq``) of each id within
   the batch and drops ids already in the raw table, with an anti-join on ids.
4. ``land`` returns the rows to append, in the raw table's layout.

The raw table's identity is its ``id`` column: SHA-256 of the canonical JSON of
``{entity, extracted_at, observed_at, payload_hash, source, source_record_id}``
where ``extracted_at`` is kept only when the record has neither a source id nor
an event time. A re-capture of an unchanged record therefore gets the same id
and lands once; a correction changes the payload hash and lands as a new row.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.json import is_object, lower_escapes, parse, payload_hash
from tidemark.functions.time import iso_utc_text
from tidemark.operators.summaries import entity_run_summary
from tidemark.operators.validation import validate as validate_payloads
from tidemark.streaming.paths import exists

IDENTIFIER = r"^[a-z0-9_]+\z"
MAX_IDENTIFIER = 64
MAX_SOURCE_RECORD_ID = 512
MAX_BATCH_ID = 128

# Column holding the payload parsed once into a variant while a batch is prepared.
PARSED = "_pv"

RAW_SCHEMA = (
    "id string, source string, entity string, source_record_id string, observed_at timestamp, "
    "extracted_at timestamp, loaded_at timestamp, batch_id string, schema_name string, schema_version string, "
    "is_valid boolean, validation_errors array<struct<path:string,message:string,type:string>>, payload string"
)
RAW_COLUMNS = [
    "id", "source", "entity", "source_record_id", "observed_at", "extracted_at", "loaded_at", "batch_id",
    "schema_name", "schema_version", "is_valid", "validation_errors", "payload",
]


def _identifier_ok(c: Column) -> Column:
    return c.isNotNull() & c.rlike(IDENTIFIER) & (F.char_length(c) <= MAX_IDENTIFIER)


def envelope_breaches(df: DataFrame) -> Column:
    """Array of the envelope fields a record breaks (empty when it may land)."""
    sid = F.col("source_record_id")
    bid = F.col("batch_id")
    checks = [
        ("source", ~_identifier_ok(F.col("source"))),
        ("entity", ~_identifier_ok(F.col("entity"))),
        ("payload", ~is_object(F.col(PARSED) if PARSED in df.columns else parse(F.col("payload")))),
        ("extracted_at", F.col("extracted_at").isNull()),
        ("source_record_id", F.coalesce(F.char_length(sid) > MAX_SOURCE_RECORD_ID, F.lit(False))),
        ("batch_id", F.coalesce((bid == "") | (F.char_length(bid) > MAX_BATCH_ID), F.lit(False))),
    ]
    return F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
        lambda x: x.isNotNull(),
    )


def envelope_check(extracted: DataFrame) -> DataFrame:
    """One row per (input_seq, field) breach."""
    return extracted.select("input_seq", F.explode(envelope_breaches(extracted)).alias("field"))


def split_envelope(extracted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records that may land, quarantined records with their breached fields)."""
    tagged = extracted.withColumn("_breaches", envelope_breaches(extracted))
    ok = tagged.where(F.size("_breaches") == 0).drop("_breaches")
    quarantined = tagged.where(F.size("_breaches") > 0).withColumnRenamed("_breaches", "breaches")
    return ok, quarantined


def record_id(source: Column, entity: Column, phash: Column, source_record_id: Column,
              observed_at: Column, extracted_at: Column) -> Column:
    """Content address of a record (see the module docstring)."""
    keep_capture = source_record_id.isNull() & observed_at.isNull()
    body = F.struct(
        entity.alias("entity"),
        F.when(keep_capture, iso_utc_text(extracted_at)).alias("extracted_at"),
        iso_utc_text(observed_at).alias("observed_at"),
        phash.alias("payload_hash"),
        source.alias("source"),
        source_record_id.alias("source_record_id"),
    )
    return F.sha2(lower_escapes(F.to_json(body, {"ignoreNullFields": "false"})), 256)


def with_payload_hash(df: DataFrame) -> DataFrame:
    return df.withColumn("payload_hash", payload_hash(F.col("payload")))


def with_record_id(df: DataFrame) -> DataFrame:
    """Adds ``payload_hash`` and ``id``."""
    hashed = with_payload_hash(df)
    return hashed.withColumn(
        "id",
        record_id(F.col("source"), F.col("entity"), F.col("payload_hash"), F.col("source_record_id"),
                  F.col("observed_at"), F.col("extracted_at")),
    )


def identity_check(raw: DataFrame) -> DataFrame:
    """Whether each landed row still carries its content address: ``source, entity, mismatched, id``.

    The address is computed anew from the row's own fields. ``id`` is given for mismatched rows only, so the result
    stays small beside the table. A payload that is no JSON object has no address and is a mismatch.
    """
    anew = with_record_id(raw.withColumnRenamed("id", "stored_id"))
    mismatched = F.col("payload_hash").isNull() | ~F.col("id").eqNullSafe(F.col("stored_id"))
    return anew.select("source", "entity", mismatched.alias("mismatched"), F.when(mismatched, F.col("stored_id")).alias("id"))


def validate(df: DataFrame) -> DataFrame:
    """Adds ``schema_name, schema_version, validation_errors, is_valid`` from the entity schemas."""
    return validate_payloads(df)


def _checked(extracted: DataFrame) -> DataFrame:
    """All records with the envelope fields they break (``breaches``), validation state, payload hash and id.

    The payload is parsed into a variant once; the envelope check and the validation both read it.
    """
    parsed = extracted.withColumn(PARSED, parse(F.col("payload")))
    return with_record_id(validate(parsed.withColumn("breaches", envelope_breaches(parsed))))


def _accepted(checked: DataFrame, default_batch_id: str) -> DataFrame:
    """The checked records that may land, each with a batch id."""
    return checked.where(F.size("breaches") == 0).drop("breaches").withColumn(
        "batch_id", F.coalesce(F.col("batch_id"), F.lit(default_batch_id)))


def prepare(extracted: DataFrame, default_batch_id: str) -> DataFrame:
    """Records that pass the envelope check, with batch id, validation state, payload hash and id."""
    return _accepted(_checked(extracted), default_batch_id)


def landed_ids(prepared: DataFrame, raw: DataFrame) -> DataFrame:
    """Ids of the batch that the raw table already holds.

    An id determines its source and entity, so only the raw partitions of the batch's (source, entity)
    pairs are read; and only raw ids matching a batch id leave the join. Adaptive execution sends the batch's
    ids to all tasks when their measured size allows it.
    """
    ids = raw.select("id")
    if "source" in raw.columns and "entity" in raw.columns:
        pairs = prepared.select("source", "entity").distinct()
        ids = raw.join(pairs, ["source", "entity"], "left_semi").select("id")
    batch_ids = prepared.select("id").distinct()
    return ids.join(batch_ids, "id", "left_semi").distinct()


def choose_new(prepared: DataFrame, raw: DataFrame) -> DataFrame:
    """``(id, input_seq)``: the first copy of each id of the batch that the raw table does not hold yet.

    The first copy is a grouped minimum (map-side combine, so a record repeated many times in one batch
    is reduced before the shuffle).
    """
    first = prepared.groupBy("id").agg(F.min("input_seq").alias("input_seq"))
    return first.join(landed_ids(prepared, raw), "id", "left_anti")


def tag_inserted(prepared: DataFrame, raw: DataFrame) -> DataFrame:
    """``prepared`` plus a boolean ``inserted``: true for the records ``choose_new`` picks.

    Of records that share an id and an ``input_seq`` too, one is inserted.
    """
    rows = prepared.withColumn("_row", F.monotonically_increasing_id())
    first = rows.groupBy("id").agg(F.min(F.struct("input_seq", "_row"))["_row"].alias("_row"))
    chosen = first.join(landed_ids(prepared, raw), "id", "left_anti").withColumn("inserted", F.lit(True))
    return rows.join(chosen, ["id", "_row"], "left").drop("_row").withColumn(
        "inserted", F.coalesce(F.col("inserted"), F.lit(False)))


def to_raw_rows(records: DataFrame, load_time) -> DataFrame:
    """Records in the raw table's layout, stamped with ``loaded_at``."""
    return records.select(
        "id", "source", "entity", "source_record_id", "observed_at", "extracted_at",
        F.lit(load_time).cast("timestamp").alias("loaded_at"),
        "batch_id", "schema_name", "schema_version", "is_valid", "validation_errors", "payload",
    )


def land(extracted: DataFrame, raw: DataFrame, load_time, default_batch_id: str) -> DataFrame:
    """The rows an incoming batch adds to the raw table (lazy; nothing is written)."""
    tagged = tag_inserted(prepare(extracted, default_batch_id), raw)
    return to_raw_rows(tagged.where("inserted"), load_time)


def with_extracted_date(df: DataFrame) -> DataFrame:
    return df.withColumn("extracted_date", F.to_date("extracted_at"))


def append_raw(rows: DataFrame, target: str) -> None:
    """Append rows to a raw table laid out by source, entity and UTC extraction date.

    The ``rebalance`` hint clusters rows by partition folder so each folder gets few files, and lets
    adaptive execution split a hot folder (one busy market on one day) over several writers and merge
    small ones, instead of one task writing the hot folder alone.
    """
    keys = ["source", "entity", "extracted_date"]
    (with_extracted_date(rows)
     .hint("rebalance", *keys)
     .write.mode("append")
     .partitionBy("source", "entity", "extracted_date")
     .parquet(target))


def read_landed(spark: SparkSession, target: str) -> DataFrame:
    """A raw table that ``append_raw`` wrote; empty while nothing is written.

    The schema is given, not inferred: a table without rows can be read, and a source named ``123`` stays text.
    """
    if not exists(spark, target):
        return spark.createDataFrame([], RAW_SCHEMA)
    return spark.read.schema(f"{RAW_SCHEMA}, extracted_date date").parquet(target).select(*RAW_COLUMNS)


def land_batch(extracted: DataFrame, raw: DataFrame, run: str, load_time, default_batch_id: str) -> DataFrame:
    """Land one batch in the lasting raw table ``run/raw``; returns the tagged batch, stored.

    Breaching records go to ``run/quarantine`` and the counts per entity to ``run/run_summary``, each in a folder
    of its own per batch. Records that ``raw`` or ``run/raw`` hold are skipped, so landing a batch again, also
    after a failed write, inserts nothing twice. The batch is checked once and kept while it is divided and tagged.
    """
    spark = extracted.sparkSession
    batch = f"landing={uuid.uuid4().hex}"
    known = raw.select("id", "source", "entity").unionByName(
        read_landed(spark, f"{run}/raw").select("id", "source", "entity"))
    checked = _checked(extracted).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tag_inserted(_accepted(checked, default_batch_id), known).write.parquet(f"{run}/tagged/{batch}")
        checked.where(F.size("breaches") > 0).select(*extracted.columns, "breaches").write.parquet(
            f"{run}/quarantine/{batch}")
    finally:
        checked.unpersist()
    tagged = spark.read.parquet(f"{run}/tagged/{batch}")
    append_raw(to_raw_rows(tagged.where("inserted"), load_time), f"{run}/raw")
    entity_run_summary(tagged).write.parquet(f"{run}/run_summary/{batch}")
    return tagged


def route_by_entity(raw: DataFrame) -> DataFrame:
    """Rows and valid rows per (source, entity, UTC extraction date) partition."""
    return with_extracted_date(raw).groupBy("source", "entity", "extracted_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("is_valid")).alias("valid_rows"),
    )



class BatchIdConflict(ValueError):
    """Records of a run carry a batch id other than the run's own."""


def batch_id_conflicts(extracted: DataFrame, batch_id: str) -> DataFrame:
    """Records whose own batch id is set and differs from the run's ``batch_id``."""
    own = F.col("batch_id")
    return extracted.where(own.isNotNull() & (own != F.lit(batch_id))).select("input_seq", "batch_id")


def require_single_batch(extracted: DataFrame, batch_id: str) -> None:
    """Strict runs: raise when any record names another batch (reads at most one offending row)."""
    hit = batch_id_conflicts(extracted, batch_id).limit(1).collect()
    if hit:
        raise BatchIdConflict(f"record {hit[0]['input_seq']} has batch id {hit[0]['batch_id']!r}, "
                              f"the run's is {batch_id!r}")
