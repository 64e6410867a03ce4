"""Completed landings drive the refresh: one stream notes ready entities, a second rebuilds the marts they feed.

The landing stream appends to a completions table: for each micro-batch the entities that it gave new rows, once all its
writes have succeeded. The refresh stream reads that table alone. So a failed landing triggers nothing, replayed records
trigger nothing, and either stream may stop: a completion is noted from the stored result of its micro-batch, and stays in the
table until the refresh stream has rebuilt from it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.plans.refresh import models_fed_by, refresh
from tidemark.streaming.paths import child_names, exists, make_folder, move

COMPLETION_SCHEMA = "source string, entity string, inserted bigint"


def ready_entities(tagged: DataFrame) -> DataFrame:
    """Entities that a micro-batch gave new rows; for CSV imports only valid rows count."""
    counts = F.col("inserted") & ((F.col("source") != "csv_import") | F.col("is_valid"))
    return tagged.where(counts).groupBy("source", "entity").agg(F.count("*").alias("inserted"))


def note_completions(spark: SparkSession, work: str, completions: str, epoch_id: int) -> None:
    """Append the ready entities of a landed micro-batch to the completions table, once.

    ``work`` is the working folder of the landing stream. The rows appear all at once, under the name of the micro-batch.
    """
    noted = f"{completions}/epoch={epoch_id}"
    if exists(spark, noted):
        return
    ready = ready_entities(spark.read.parquet(f"{work}/tagged/epoch={epoch_id}"))
    writing = f"{work}/noting/{uuid.uuid4().hex}"
    ready.write.parquet(writing)
    make_folder(spark, completions)
    move(spark, writing, noted)


def start_completion_refresh(spark: SparkSession, completions: str, *, builders_loader, marts: str, checkpoint: str,
                             max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream that rebuilds marts for the completions it reads.

    ``builders_loader`` returns the model builders over everything landed so far. Each micro-batch publishes the marts it
    rebuilds, with their check report, as one new folder under ``marts``; one that an earlier try has published stays.
    """
    make_folder(spark, completions)
    reader = spark.readStream.schema(COMPLETION_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))

    def rebuild(batch: DataFrame, epoch_id: int) -> None:
        version = f"{marts}/version={epoch_id}"
        entities = [tuple(r) for r in batch.select("source", "entity").distinct().collect()]
        names = [n for n in models_fed_by(entities) if n.startswith("mart_")]
        if names and not exists(spark, version):
            refresh(builders_loader(), version, only=names)

    writer = reader.parquet(completions).writeStream.foreachBatch(rebuild).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def newest_marts(spark: SparkSession, marts: str) -> dict[str, str]:
    """The folder of the newest version of each mart that was rebuilt."""
    versions = sorted(int(n.split("=")[1]) for n in child_names(spark, marts) if n.startswith("version=") and n.split("=")[1].isdigit())
    return {name: f"{marts}/version={v}/{name}" for v in versions
            for name in child_names(spark, f"{marts}/version={v}") if name.startswith("mart_")}
