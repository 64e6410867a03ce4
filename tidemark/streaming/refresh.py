"""Rebuilding the daily candle mart as raw rows arrive.

A file stream over the raw table triggers, per micro-batch, a rebuild of the marts fed by entities that gained valid rows.

The daily candle mart has one partition for each UTC day, and only the days that a micro-batch touches are rewritten, so a
late candle costs one day, not the whole mart. The rebuild is exact: all candles of a touched day are rolled up again from
everything landed so far (newest row per key first, so late rows and corrections of any age count). A micro-batch that runs
again after a restart rewrites the same days with the same rows. Each rebuild leaves a check report of the days it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators import quality as Q
from tidemark.operators.rollup import ROLLUP_COLUMNS, ohlc_daily_rollup
from tidemark.plans import staging as S
from tidemark.plans.refresh import models_fed_by, refresh
from tidemark.streaming.paths import exists

CANDLE_ENTITY = ("coingecko", "coins_ohlc")
DAY = "candle_day"


def touched_days(batch: DataFrame) -> DataFrame:
    """The days (``candle_day``) that valid candle rows of a micro-batch can change."""
    rows = batch.where((F.col("source") == CANDLE_ENTITY[0]) & (F.col("entity") == CANDLE_ENTITY[1]) & F.col("is_valid"))
    return rows.select(F.to_date("observed_at").alias(DAY)).distinct()


def rebuild_days(raw: DataFrame, days: DataFrame) -> DataFrame:
    """Daily candles of the given days only, from the whole raw table.

    The raw scan is first bounded to the span of the days (a range filter on ``observed_at`` that reaches the Parquet scan
    and sits below the newest-row aggregate), then narrowed to the days exactly.
    """
    span = days.agg(F.min(DAY).alias("lo"), F.max(DAY).alias("hi")).collect()[0]
    if span["lo"] is not None:
        raw = raw.where(F.col("observed_at").isNull() | (
            (F.col("observed_at") >= F.lit(span["lo"])) & (F.col("observed_at") < F.lit(span["hi"]) + F.expr(
                "INTERVAL 1 DAY"))))
    candles = S.stage_coin_ohlc(raw)
    return ohlc_daily_rollup(candles.join(days, F.to_date(candles["observed_at"]).eqNullSafe(days[DAY]), "left_semi"))


def write_days(candles: DataFrame, days: DataFrame, mart: str) -> None:
    """Replace the partitions of ``days`` in the mart, and no others.

    Every written day gets one more row that stands for the day itself, so that a day whose last candle is gone is
    replaced too.
    """
    rows = candles.select(F.to_date("observed_at").alias(DAY), F.lit(True).alias("is_candle"), "*")
    (rows.unionByName(days.select(DAY, F.lit(False).alias("is_candle")), allowMissingColumns=True)
     .hint("rebalance", DAY).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DAY).parquet(mart))


def read_candles(spark: SparkSession, mart: str) -> DataFrame | None:
    """The daily candle mart as it stands, or None before its first rebuild."""
    if not exists(spark, mart):
        return None
    return spark.read.parquet(mart).where("is_candle").select(*ROLLUP_COLUMNS)


def entities_with_valid_rows(batch: DataFrame) -> list[tuple[str, str]]:
    """(source, entity) pairs that gained valid rows in a micro-batch (at most one row per entity)."""
    rows = batch.where("is_valid").select("source", "entity").distinct().collect()
    return [(r["source"], r["entity"]) for r in rows]


def refresh_candles(batch: DataFrame, epoch_id: int, raw_loader, mart_root: str) -> None:
    """Rebuild the days of the daily candle mart (``mart_root/candles``) that the micro-batch touches, and check them."""
    spark = batch.sparkSession
    days_path = f"{mart_root}/touched_days/epoch={epoch_id}"
    touched_days(batch).write.mode("overwrite").parquet(days_path)
    days = spark.read.parquet(days_path)
    if not days.limit(1).collect():
        return
    mart = f"{mart_root}/candles"
    write_days(rebuild_days(raw_loader(), days), days, mart)
    candles = read_candles(spark, mart)
    written = candles.join(days, F.to_date(candles["observed_at"]).eqNullSafe(days[DAY]), "left_semi")
    Q.check_report(written, Q.MODEL_CHECKS["mart_ohlc_candles"], "mart_ohlc_candles").write.mode(
        "overwrite").parquet(f"{mart_root}/check_reports/epoch={epoch_id}")


def refresh_micro_batch(batch: DataFrame, epoch_id: int, *, raw_loader, mart_root: str,
                        builders_loader=None, models_root: str | None = None) -> None:
    """Rebuild what this micro-batch's valid rows feed and publish new versions with their check reports.

    The days that the batch touches are rebuilt in the daily candle mart under ``mart_root``; when
    ``builders_loader`` and ``models_root`` are given, the other models fed by the batch's entities are
    rebuilt under ``models_root/version=<batch id>`` with their check report beside them. Those that need daily
    candles read the mart just published. A version that an earlier try has published stays.
    """
    spark = batch.sparkSession
    refresh_candles(batch, epoch_id, raw_loader, mart_root)
    if builders_loader is None or models_root is None or exists(spark, f"{models_root}/version={epoch_id}"):
        return
    names = [n for n in models_fed_by(entities_with_valid_rows(batch)) if n != "mart_ohlc_candles"]
    candles = read_candles(spark, f"{mart_root}/candles")
    if names:
        refresh(builders_loader(), f"{models_root}/version={epoch_id}", only=names,
                given=None if candles is None else {"mart_ohlc_candles": candles})


def start_refresh_stream(spark: SparkSession, raw_source: str, *, raw_loader, mart_root: str, checkpoint: str,
                         raw_schema: str, max_files_per_trigger: int | None = None,
                         available_now: bool = True, builders_loader=None,
                         models_root: str | None = None) -> StreamingQuery:
    """Start the refresh stream over the raw table files at ``raw_source``.

    ``raw_loader`` returns the raw table as landed so far (a DataFrame read fresh for each rebuild).
    """
    reader = spark.readStream.schema(raw_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(raw_source)

    def run(batch: DataFrame, epoch_id: int) -> None:
        refresh_micro_batch(batch, epoch_id, raw_loader=raw_loader, mart_root=mart_root,
                            builders_loader=builders_loader, models_root=models_root)

    writer = stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
