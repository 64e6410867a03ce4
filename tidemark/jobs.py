"""Runnable jobs: each takes a session and the folder holding the tables and returns a DataFrame.

These are the entry points a scheduler or a notebook calls. They read the
tables they need from ``root`` (one Parquet dataset per table), run the
library steps and, where the job publishes something, write it under the
session's checkpoint folder and return the written result.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.json import is_object, parse
from tidemark.operators import analytics as A
from tidemark.operators import candle_versions as versions
from tidemark.operators import comparisons
from tidemark.operators import landing as L
from tidemark.operators import quality as Q
from tidemark.operators import summaries as R
from tidemark.plans import marts as M
from tidemark.plans import refresh
from tidemark.plans import staging as S
from tidemark.sources import api, capture, seeds
from tidemark.sources import audit_log as audit
from tidemark.sources import change_stores as changes
from tidemark.sources import csv_files as csv
from tidemark.session import work_dir
from tidemark.sources.tables import raw_records, read_table
from tidemark.streaming import completions
from tidemark.streaming import landing as landing_stream
from tidemark.streaming import refresh as refresh_stream
from tidemark.streaming.paths import committed


# --- staging models -------------------------------------------------------------------------------

def stage_coins(spark: SparkSession, root: str) -> DataFrame:
    return S.stage_coins(raw_records(spark, root))


def stage_asset_platforms(spark: SparkSession, root: str) -> DataFrame:
    return S.stage_asset_platforms(raw_records(spark, root))


def stage_global_market(spark: SparkSession, root: str) -> DataFrame:
    return S.stage_global_market(raw_records(spark, root))


def stage_global_defi(spark: SparkSession, root: str) -> DataFrame:
    return S.stage_global_defi(raw_records(spark, root))


def stage_coin_markets(spark: SparkSession, root: str) -> DataFrame:
    return S.stage_coin_markets(raw_records(spark, root))


def stage_coin_ohlc(spark: SparkSession, root: str) -> DataFrame:
    return S.stage_coin_ohlc(raw_records(spark, root))


def stage_market_chart(spark: SparkSession, root: str) -> DataFrame:
    return S.stage_market_chart(raw_records(spark, root))


def stage_tickers(spark: SparkSession, root: str) -> DataFrame:
    return S.stage_tickers(raw_records(spark, root))


def stage_order_books(spark: SparkSession, root: str) -> DataFrame:
    return S.stage_order_books(raw_records(spark, root))


def stage_daily_prices(spark: SparkSession, root: str) -> DataFrame:
    return S.stage_daily_prices(raw_records(spark, root))


def stage_csv_ohlcv(spark: SparkSession, root: str) -> DataFrame:
    return S.stage_csv_ohlcv(raw_records(spark, root))


def stage_macro_series(spark: SparkSession, root: str) -> DataFrame:
    return S.stage_macro_series(raw_records(spark, root))


# --- marts ----------------------------------------------------------------------------------------

def ohlc_daily_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Daily candle mart, written in full and read back."""
    return M.publish(M.daily_candles(raw_records(spark, root)), work_dir(spark, "mart_ohlc_candles"))


def ohlcv_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily OHLCV mart, written in full, with the report of its grain, not-null and midnight checks beside it."""
    return _checked_mart(M.ohlcv_daily(raw_records(spark, root)), Q.OHLCV_DAILY_CHECKS, "mart_ohlcv_daily")


def mart_coins(spark: SparkSession, root: str) -> DataFrame:
    return M.publish(M.mart_coins(raw_records(spark, root)), work_dir(spark, "mart_coins"))


def mart_order_books(spark: SparkSession, root: str) -> DataFrame:
    return M.publish(M.mart_order_books(raw_records(spark, root)), work_dir(spark, "mart_order_books"))


def _checked_mart(mart: DataFrame, checks, model: str) -> DataFrame:
    """The published mart, with its check report beside it; the mart is computed once for both."""
    path = work_dir(mart.sparkSession, model)
    counted = Q.write_counted(mart, f"{path}/mart", checks)
    written = mart.sparkSession.read.parquet(f"{path}/mart")
    Q.check_report(written, checks, model, counted).write.parquet(f"{path}/check_report")
    return written


def mart_curated_assets(spark: SparkSession, root: str) -> DataFrame:
    return _checked_mart(M.mart_curated_assets(read_table(spark, root, "curated_assets")), Q.CURATED_ASSETS_CHECKS, "mart_curated_assets")


def mart_curated_platforms(spark: SparkSession, root: str) -> DataFrame:
    return _checked_mart(M.mart_curated_platforms(read_table(spark, root, "curated_platforms")), Q.CURATED_PLATFORMS_CHECKS, "mart_curated_platforms")


def mart_provider_mappings(spark: SparkSession, root: str) -> DataFrame:
    return _checked_mart(M.mart_provider_mappings(read_table(spark, root, "asset_mappings")),
                         Q.PROVIDER_MAPPINGS_CHECKS, "mart_provider_mappings")


def asset_identity_join(spark: SparkSession, root: str) -> DataFrame:
    return M.asset_identity_join(
        M.ohlcv_daily(raw_records(spark, root)),
        read_table(spark, root, "asset_mappings"),
        read_table(spark, root, "curated_assets"),
    )


# --- landing ----------------------------------------------------------------------------------------

# Load clock and fallback batch id of a landing run started from these jobs; pass your own to the
# library functions for other runs.
LOAD_TIME = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
DEFAULT_BATCH_ID = "batch-default"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the checkpoint folder and read it back, cutting its lineage."""
    path = work_dir(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def envelope_check(spark: SparkSession, root: str) -> DataFrame:
    return L.envelope_check(read_table(spark, root, "extracted_records"))


def payload_validate(spark: SparkSession, root: str) -> DataFrame:
    """Validity and error list of every extracted record whose payload is a JSON object."""
    ex = read_table(spark, root, "extracted_records").withColumn(L.PARSED, parse(F.col("payload")))
    objects = ex.where(is_object(F.col(L.PARSED)))
    return L.validate(objects).select(
        "input_seq", "source", "entity", "schema_name", "schema_version", "is_valid", "validation_errors"
    )


def payload_hash(spark: SparkSession, root: str) -> DataFrame:
    ex = read_table(spark, root, "extracted_records")
    return L.with_payload_hash(ex).where(F.col("payload_hash").isNotNull()).select("input_seq", "payload_hash")


def raw_record_id(spark: SparkSession, root: str) -> DataFrame:
    ok, _ = L.split_envelope(read_table(spark, root, "extracted_records"))
    return L.with_record_id(ok).select("input_seq", "id")


def raw_identity_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows per source and entity whose stored id is not their content address; a re-capture of them would land twice.

    The ids of those rows are written beside the check in the work folder.
    """
    path = work_dir(spark, "raw_identity_audit")
    L.identity_check(raw_records(spark, root)).write.parquet(f"{path}/checked")
    checked = spark.read.parquet(f"{path}/checked")
    checked.where("mismatched").select("source", "entity", "id").write.parquet(f"{path}/mismatched_ids")
    return checked.groupBy("source", "entity").agg(
        F.count("*").alias("rows"), F.count_if("mismatched").alias("mismatched"))


def _prepared(spark: SparkSession, root: str) -> DataFrame:
    return materialize(L.prepare(read_table(spark, root, "extracted_records"), DEFAULT_BATCH_ID), "prepared")


def idempotent_append(spark: SparkSession, root: str) -> DataFrame:
    return L.choose_new(_prepared(spark, root), raw_records(spark, root)).select("id", "input_seq")


def _tagged(spark: SparkSession, root: str) -> DataFrame:
    """The prepared batch tagged with ``inserted``, written once.

    The prepared batch is read three times while tagging (first copy per id, the id lookup, the join back),
    so it is kept with ``persist`` (memory and disk; a lost executor recomputes its part) instead of being
    written; only the tagged batch, which the append and the run summary both read, is written.
    """
    prepared = L.prepare(read_table(spark, root, "extracted_records"), DEFAULT_BATCH_ID).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        return materialize(L.tag_inserted(prepared, raw_records(spark, root)), "tagged")
    finally:
        prepared.unpersist()


def _land(spark: SparkSession, root: str, extracted: DataFrame, run: str) -> DataFrame:
    """Land a batch in the raw table of the run folder; the rows that this adds."""
    tagged = L.land_batch(extracted, raw_records(spark, root), run, LOAD_TIME, DEFAULT_BATCH_ID)
    return L.to_raw_rows(tagged.where("inserted"), LOAD_TIME)


def land_extracted_records(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Land the incoming batch: quarantine, append new rows to a partitioned raw table, write the summary.

    ``run`` is the folder of the lasting raw table, a fresh one by default. Landing the same batch there again
    inserts nothing and returns no rows.
    """
    return _land(spark, root, read_table(spark, root, "extracted_records"),
                 run or work_dir(spark, "land_extracted_records"))


def land_and_refresh(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Land the incoming batch, then rebuild and check the marts that it feeds; the daily OHLCV mart as it then stands.

    ``run`` is the folder of the lasting raw table and of the marts, a fresh one by default. Each call publishes its
    marts with their check report in a folder of its own.
    """
    run = run or work_dir(spark, "land_and_refresh")
    tagged = L.land_batch(read_table(spark, root, "extracted_records"), raw_records(spark, root), run, LOAD_TIME,
                          DEFAULT_BATCH_ID)
    gained = refresh_stream.entities_with_valid_rows(tagged.where("inserted"))
    raw = raw_records(spark, root).select(*L.RAW_COLUMNS).unionByName(L.read_landed(spark, f"{run}/raw"))
    marts = f"{run}/marts-{uuid.uuid4().hex}"
    refresh.refresh(_builders(spark, root, raw), marts, only=[*refresh.models_fed_by(gained), "mart_ohlcv_daily"])
    return spark.read.parquet(f"{marts}/mart_ohlcv_daily").select(
        "coin_id", "vs_currency", "observed_at", "open", "high", "low", "close", "volume", "market_cap", "price",
        "raw_record_id", "extracted_at")


def route_by_entity(spark: SparkSession, root: str) -> DataFrame:
    """Write the raw table partitioned by source, entity and extraction date, then count each partition."""
    target = work_dir(spark, "raw_by_entity")
    L.append_raw(raw_records(spark, root), target)
    return L.route_by_entity(L.read_landed(spark, target))


def entity_run_summary(spark: SparkSession, root: str) -> DataFrame:
    return R.entity_run_summary(_tagged(spark, root)).select(
        "source", "entity", "batch_id", "extracted", "valid", "invalid", "inserted", "valid_inserted",
        "skipped", "failed",
    )


def source_run_summary(spark: SparkSession, root: str) -> DataFrame:
    return R.source_run_summary(R.entity_run_summary(_tagged(spark, root)))


def validation_error_report(spark: SparkSession, root: str) -> DataFrame:
    return R.validation_error_report(raw_records(spark, root))


def completion_gate(spark: SparkSession, root: str, completions: str | None = None) -> DataFrame:
    """Entities ready for a rebuild; they are appended to the completions table, a fresh one by default."""
    ready = materialize(R.completion_gate(R.entity_run_summary(_tagged(spark, root))), "ready_entities")
    ready.withColumn("completed_at", F.lit(LOAD_TIME).cast("timestamp")).write.mode("append").parquet(
        completions or work_dir(spark, "completions"))
    return ready.select("source", "entity", "inserted", "invalid")


# --- captured responses -------------------------------------------------------------------------------

MAX_PAGES = 1
VS_CURRENCIES = ("usd",)


def _responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "api_responses")


def _active_markets(spark: SparkSession, root: str) -> DataFrame:
    return seeds.market_universe(read_table(spark, root, "market_universe"))


def request_grid(spark: SparkSession, root: str) -> DataFrame:
    return api.request_grid(read_table(spark, root, "asset_mappings"), VS_CURRENCIES)


def response_error_split(spark: SparkSession, root: str) -> DataFrame:
    """Rejected responses, also written to a quarantine folder."""
    rejects = api.response_error_split(_responses(spark, root))
    return materialize(rejects, "response_quarantine")


def response_list_explode(spark: SparkSession, root: str) -> DataFrame:
    return api.response_list_explode(_responses(spark, root)).select(
        "response_id", "position", "source", "entity", "source_record_id", "observed_at", "extracted_at", "payload")


def response_object_unwrap(spark: SparkSession, root: str) -> DataFrame:
    responses = _responses(spark, root)
    api.response_rejects_without_data(responses).write.mode("overwrite").parquet(
        work_dir(spark, "snapshot_rejects"))
    return api.response_object_unwrap(responses)


def response_keyed_explode(spark: SparkSession, root: str) -> DataFrame:
    return api.response_keyed_explode(_responses(spark, root)).select(
        "response_id", "symbol", "trading_date", "source_record_id", "payload")


def page_cutoff(spark: SparkSession, root: str) -> DataFrame:
    return api.page_cutoff(_responses(spark, root), MAX_PAGES)


def market_snapshot_records(spark: SparkSession, root: str) -> DataFrame:
    return api.market_snapshot_records(_responses(spark, root), MAX_PAGES).select(
        "response_id", "position", "source_record_id", "observed_at", "extracted_at", "payload")


def ohlc_array_records(spark: SparkSession, root: str) -> DataFrame:
    responses = _responses(spark, root)
    api.ohlc_rejects(responses).write.mode("overwrite").parquet(work_dir(spark, "candle_rejects"))
    return api.ohlc_array_records(responses).select(
        "response_id", "position", "coin_id", "vs_currency", "days", "interval", "timestamp_ms",
        "open", "high", "low", "close", "observed_at", "source_record_id")


def market_chart_align(spark: SparkSession, root: str) -> DataFrame:
    return api.market_chart_align(_responses(spark, root)).select(
        "response_id", "timestamp_ms", "coin_id", "vs_currency", "days", "interval", "price", "market_cap",
        "total_volume", "observed_at", "source_record_id")


def ticker_records(spark: SparkSession, root: str) -> DataFrame:
    return api.ticker_records(_responses(spark, root), _active_markets(spark, root)).select(
        "response_id", "exchange_id", "symbol", "base_asset", "quote_asset", "observed_at", "source_record_id",
        "bid", "ask", "last", "base_volume", "quote_volume")


def order_book_records(spark: SparkSession, root: str) -> DataFrame:
    return api.order_book_records(_responses(spark, root), _active_markets(spark, root)).select(
        "response_id", "exchange_id", "symbol", "order_book_limit", "observed_at", "source_record_id", "nonce",
        "best_bid", "best_ask", "bids", "asks")


def _extracted(spark: SparkSession, root: str, run: str) -> DataFrame:
    """What each captured response yields, stored; the outcome of each is stored beside it."""
    markets = seeds.require_active(_active_markets(spark, root))
    path = f"{run}/extracted/{uuid.uuid4().hex}"
    # Bodies differ much in length and few files hold many of them, so they are dealt out before they are read.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    capture.extract(_responses(spark, root).repartition(tasks, "response_id"), markets).write.parquet(path)
    extracted = spark.read.parquet(path)
    capture.outcomes(extracted).write.mode("overwrite").parquet(f"{run}/response_outcomes")
    return extracted


def capture_api_responses(spark: SparkSession, root: str) -> DataFrame:
    """Extracted records of a whole capture run; the work folder tells the outcome of every response."""
    return capture.records(_extracted(spark, root, work_dir(spark, "capture_api_responses")))


def _land_responses(spark: SparkSession, root: str, run: str) -> DataFrame:
    """Land what all captured responses hold; returns the added rows."""
    records = capture.records(_extracted(spark, root, run))
    tagged = L.land_batch(records, raw_records(spark, root), run, LOAD_TIME, DEFAULT_BATCH_ID)
    added = L.to_raw_rows(tagged.where("inserted"), LOAD_TIME)
    found = spark.read.parquet(f"{run}/response_outcomes")
    capture.run_summary(found, added).write.mode("overwrite").parquet(f"{run}/capture_summary")
    R.source_run_summary(R.entity_run_summary(tagged), found.where("outcome = 'failed'")).write.mode("overwrite").parquet(
        f"{run}/source_summary")
    return added


def land_api_responses(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Take all captured responses into the raw table of the run folder; the rows that this adds.

    The folder also gets the outcome of every response with the reason (``response_outcomes``), and the summaries of the
    run per entity and per source, failed extractions included. Another run over the same responses adds nothing.
    """
    added = _land_responses(spark, root, run or work_dir(spark, "land_api_responses"))
    return added.select("id", "source", "entity", "source_record_id", "observed_at", "extracted_at", "payload")


def capture_run_summary(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """How landing all captured responses went: responses, failures and records for each entity."""
    run = run or work_dir(spark, "capture_run_summary")
    _land_responses(spark, root, run)
    return spark.read.parquet(f"{run}/capture_summary")


def market_universe(spark: SparkSession, root: str) -> DataFrame:
    """Active markets; invalid rows are reported to a folder and an empty universe is an error."""
    universe = read_table(spark, root, "market_universe")
    seeds.universe_rejects(universe).write.mode("overwrite").parquet(work_dir(spark, "universe_rejects"))
    return seeds.require_active(seeds.market_universe(universe))


def mapped_provider_ids(spark: SparkSession, root: str) -> DataFrame:
    return seeds.mapped_provider_ids(read_table(spark, root, "asset_mappings"), "coingecko")


# --- delivered CSV files ----------------------------------------------------------------------------------

# The import window of the backfill job (inclusive UTC dates).
BACKFILL_START = dt.date(2026, 2, 1)
BACKFILL_END = dt.date(2026, 2, 28)


def _csv(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "csv_files")


def csv_contract_scan(spark: SparkSession, root: str) -> DataFrame:
    return csv.csv_contract_scan(_csv(spark, root))


def csv_header_check(spark: SparkSession, root: str) -> DataFrame:
    return csv.csv_header_check(_csv(spark, root))


def csv_filename_identity(spark: SparkSession, root: str) -> DataFrame:
    return csv.csv_filename_identity(_csv(spark, root))


def csv_header_identity(spark: SparkSession, root: str) -> DataFrame:
    return csv.csv_header_identity(_csv(spark, root))


def csv_row_envelope(spark: SparkSession, root: str) -> DataFrame:
    return csv.csv_row_envelope(_csv(spark, root)).select(
        "file_id", "row_number", "source", "entity", "source_record_id", "observed_at", "payload")


def csv_row_checks(spark: SparkSession, root: str) -> DataFrame:
    return csv.csv_row_checks(_csv(spark, root))


def csv_backfill_window(spark: SparkSession, root: str) -> DataFrame:
    return csv.backfill_window(csv.csv_row_envelope(_csv(spark, root)), BACKFILL_START, BACKFILL_END).select(
        "file_id", "row_number")


def import_csv_files(spark: SparkSession, root: str, run: str | None = None, start: dt.date | None = None,
                     end: dt.date | None = None) -> DataFrame:
    """Import the delivered files into the raw table of the run folder; the rows that this adds.

    Flagged records land as invalid. ``rejected_files`` and ``row_errors`` beside the raw table list every error.
    ``start`` and ``end`` limit the UTC dates of observation, both included; by default all records are imported.
    """
    run = run or work_dir(spark, "import_csv_files")
    csv.csv_header_check(_csv(spark, root)).write.mode("overwrite").parquet(f"{run}/rejected_files")
    csv.csv_row_checks(_csv(spark, root)).write.mode("overwrite").parquet(f"{run}/row_errors")
    # the row checks are part of the CSV payload schema, so validation flags the same records
    return _land(spark, root, csv.csv_extracted_records(_csv(spark, root), LOAD_TIME, start, end).drop("row_errors"), run)


# --- change stores and the audit log -------------------------------------------------------------------

# Clock of the audit-log retention job.
AUDIT_NOW = dt.datetime(2026, 3, 31, tzinfo=dt.timezone.utc)


def import_change_records(spark: SparkSession, root: str, run: str | None = None,
                          cursor: dt.datetime | None = None) -> DataFrame:
    """Store rows updated after ``cursor`` (all by default) as extracted records; they are landed too.

    Rows that are rejected are reported in the run folder, beside the raw table.
    """
    rows = read_table(spark, root, "change_records")
    run = run or work_dir(spark, "import_change_records")
    changes.change_record_rejects(rows, cursor).write.mode("overwrite").parquet(f"{run}/rejects")
    records = changes.import_change_records(rows, cursor)
    _land(spark, root, records.select(
        F.xxhash64("db_file", "id").alias("input_seq"), "source", "entity", "payload",
        F.lit(LOAD_TIME).cast("timestamp").alias("extracted_at"), "observed_at", "source_record_id",
        F.lit(None).cast("string").alias("batch_id")), run)
    return records


def merge_change_stores(spark: SparkSession, root: str) -> DataFrame:
    """The current state of every record over all device stores; rejected rows are reported in the work folder."""
    rows = read_table(spark, root, "change_records")
    changes.change_record_rejects(rows).write.parquet(work_dir(spark, "change_record_rejects"))
    return changes.merge_change_stores(rows)


def prune_audit_log(spark: SparkSession, root: str) -> DataFrame:
    """Kept audit lines; the log is rewritten with only them, in line order."""
    kept = audit.prune_audit_log(read_table(spark, root, "audit_lines"), AUDIT_NOW)
    kept = materialize(kept, "audit_kept")
    audit.rewrite_log(kept, work_dir(spark, "audit_log"))
    return kept


# --- data checks ---------------------------------------------------------------------------------------

def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    tickers = S.stage_tickers(raw_records(spark, root))
    return Q.check_not_null(tickers, ["exchange_id", "symbol", "observed_at", "raw_record_id", "extracted_at"],
                            "raw_record_id")


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_unique(M.mart_provider_mappings(read_table(spark, root, "asset_mappings")), "provider_asset_id")


def check_unique_grain(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_unique_grain(S.stage_daily_prices(raw_records(spark, root)), ["symbol", "trading_date"])


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    candles = M.daily_candles(raw_records(spark, root))
    return Q.check_accepted_values(candles, "days", [30]).unionByName(
        Q.check_accepted_values(candles, "interval", ["daily"]))


def check_expression(spark: SparkSession, root: str) -> DataFrame:
    raw = raw_records(spark, root)
    prices = Q.check_expression(S.stage_coin_markets(raw), "current_price_usd >= 0").select(
        F.lit("price_non_negative").alias("check"), "raw_record_id")
    midnight = Q.check_expression(M.daily_candles(raw), "observed_at = date_trunc('day', observed_at)").select(
        F.lit("midnight_aligned").alias("check"), "raw_record_id")
    return prices.unionByName(midnight)


def _builders(spark: SparkSession, root: str, raw: DataFrame | None = None):
    return refresh.model_builders(
        raw_records(spark, root) if raw is None else raw, read_table(spark, root, "curated_assets"),
        read_table(spark, root, "curated_platforms"), read_table(spark, root, "asset_mappings"))


def run_data_checks(spark: SparkSession, root: str) -> DataFrame:
    """Build every checked model, publish it, and report (model, check, failures) beside the marts."""
    builders = _builders(spark, root)
    checked = [n for n in builders if refresh.checks_of(n)]
    return refresh.refresh(builders, work_dir(spark, "marts"), only=checked)


def refresh_marts(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild every staging model and mart, then run their declared checks; returns the check report."""
    return refresh.refresh(_builders(spark, root), work_dir(spark, "marts"))


# --- analytics over the marts ----------------------------------------------------------------------------

def coin_monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    return A.coin_monthly_summary(M.ohlcv_daily(raw_records(spark, root)), min_days=1)


def daily_volume_rank(spark: SparkSession, root: str) -> DataFrame:
    return A.daily_volume_rank(M.ohlcv_daily(raw_records(spark, root)))


def daily_close_change(spark: SparkSession, root: str) -> DataFrame:
    return A.daily_close_change(M.ohlcv_daily(raw_records(spark, root)))


def candle_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Missing 4-hour candles per coin, which leave daily candles partial, so that they can be captured again."""
    return A.candle_gaps(S.stage_coin_ohlc(raw_records(spark, root)))


def daily_candle_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every daily candle as it stood at each point in time, so that a backtest sees only what was known then."""
    return versions.daily_candle_versions(S.candle_captures(raw_records(spark, root)))


def candle_price_check(spark: SparkSession, root: str) -> DataFrame:
    """Each candle's close beside the last exchange price of its asset before it, to find sources that disagree."""
    raw = raw_records(spark, root)
    return comparisons.candle_price_check(S.stage_coin_ohlc(raw), S.stage_tickers(raw), read_table(spark, root, "asset_mappings"))


def ticker_range_check(spark: SparkSession, root: str) -> DataFrame:
    """The 24-hour price range that exchanges report beside the prices captured in those 24 hours."""
    return comparisons.ticker_range_check(S.stage_tickers(raw_records(spark, root)))


def coin_move_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Which coins move together: the correlation of the daily moves of each pair."""
    return comparisons.coin_move_correlation(M.daily_candles(raw_records(spark, root)))


def ticker_hourly_buckets(spark: SparkSession, root: str) -> DataFrame:
    return A.ticker_hourly_buckets(S.stage_tickers(raw_records(spark, root)))


def widest_spreads_top_k(spark: SparkSession, root: str) -> DataFrame:
    return A.widest_spreads_top_k(M.mart_order_books(raw_records(spark, root)), k=1000)


def approx_distinct_instruments(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_distinct_instruments(raw_records(spark, root))


def instruments_by_month(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Distinct records per source, entity and month, from sketches that are kept per day.

    The run folder keeps the sketches, so a later call with it answers without reading the raw table again.
    """
    store = f"{run or work_dir(spark, 'instruments_by_month')}/instrument_sketches"
    if not committed(spark, store):
        A.instrument_sketches(raw_records(spark, root)).write.mode("overwrite").parquet(store)
    return A.instruments_by_month(spark.read.parquet(store))


def ticker_spread_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return A.ticker_spread_quantiles(S.stage_tickers(raw_records(spark, root)))


# --- streaming -----------------------------------------------------------------------------------------

def single_file_glob(path: str) -> str:
    """A glob matching exactly ``path``; a file stream over a single-file table needs a glob, not a file path."""
    return path[:-1] + "[" + path[-1] + "]"


def _drain_landing(spark: SparkSession, root: str, run: str, on_batch: Callable[[int], None] | None = None) -> None:
    """Land all extracted records that wait as a stream; with the folder of an earlier run it goes on from there."""
    query = landing_stream.start_landing_stream(
        spark, single_file_glob(f"{root}/extracted_records.parquet"), target=f"{run}/raw", work=f"{run}/work",
        checkpoint=f"{run}/checkpoint", load_time=LOAD_TIME, default_batch_id=DEFAULT_BATCH_ID,
        base_raw=raw_records(spark, root), on_batch=on_batch)
    query.awaitTermination()


def stream_landing(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Land the extracted records as a stream (drained with an available-now trigger); returns the appended rows.

    With the ``run`` folder of an earlier call the stream goes on where that one stopped.
    """
    run = run or work_dir(spark, "stream_landing")
    _drain_landing(spark, root, run)
    return L.read_landed(spark, f"{run}/raw").select(
        "id", "source", "entity", "source_record_id", "observed_at", "extracted_at", "batch_id", "is_valid",
        "payload")


def stream_landing_summaries(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Run summaries that the landing stream writes per micro-batch, added up once it is drained."""
    run = run or work_dir(spark, "stream_landing_summaries")
    _drain_landing(spark, root, run)
    return R.total_run_summary(spark.read.parquet(f"{run}/work/run_summary"))


def stream_refresh(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Rebuild the daily candle mart from a stream over the raw table; returns the mart as it then stands."""
    run = run or work_dir(spark, "stream_refresh")
    mart_root = f"{run}/daily_candles"
    query = refresh_stream.start_refresh_stream(
        spark, single_file_glob(f"{root}/raw_records.parquet"), raw_loader=lambda: raw_records(spark, root), mart_root=mart_root,
        checkpoint=f"{run}/checkpoint", raw_schema=L.RAW_SCHEMA, builders_loader=lambda: _builders(spark, root),
        models_root=f"{run}/models")
    query.awaitTermination()
    candles = refresh_stream.read_candles(spark, f"{mart_root}/candles")
    return M.daily_candles(raw_records(spark, root)).limit(0) if candles is None else candles  # none without any candle


# The jobs that give the same rows as a mart, where they are named otherwise.
MART_JOBS = {"mart_ohlc_candles": "ohlc_daily_rollup", "mart_ohlcv_daily": "ohlcv_daily"}


def refresh_on_completion(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Land the extracted records as a stream, and rebuild in a second stream the marts of the entities that gained rows.

    Returns the rebuilt marts with their row counts. With the ``run`` folder of an earlier call both streams go on where
    they stopped.
    """
    run = run or work_dir(spark, "refresh_on_completion")
    completed, marts = f"{run}/completions", f"{run}/marts"
    _drain_landing(spark, root, run, lambda epoch: completions.note_completions(spark, f"{run}/work", completed, epoch))

    def builders():
        raw = raw_records(spark, root).select(*L.RAW_COLUMNS).unionByName(L.read_landed(spark, f"{run}/raw"))
        return _builders(spark, root, raw)

    completions.start_completion_refresh(spark, completed, builders_loader=builders, marts=marts,
                                         checkpoint=f"{run}/refresh_checkpoint").awaitTermination()
    counts = [(MART_JOBS.get(name, name), spark.read.parquet(path).count())
              for name, path in completions.newest_marts(spark, marts).items()]
    return spark.createDataFrame(counts, "mart string, rows bigint")


# --- pass-through and renamed marts --------------------------------------------------------------------

def mart_asset_platforms(spark: SparkSession, root: str) -> DataFrame:
    return M.publish(M.mart_asset_platforms(raw_records(spark, root)), work_dir(spark, "mart_asset_platforms"))


def mart_market_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return M.publish(M.mart_market_snapshots(raw_records(spark, root)), work_dir(spark, "mart_market_snapshots"))


def mart_global_market(spark: SparkSession, root: str) -> DataFrame:
    return M.publish(M.mart_global_market(raw_records(spark, root)), work_dir(spark, "mart_global_market"))


def mart_global_defi(spark: SparkSession, root: str) -> DataFrame:
    return M.publish(M.mart_global_defi(raw_records(spark, root)), work_dir(spark, "mart_global_defi"))


def mart_daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    return M.publish(M.mart_daily_metrics(raw_records(spark, root)), work_dir(spark, "mart_daily_metrics"))


def mart_tickers(spark: SparkSession, root: str) -> DataFrame:
    return M.publish(M.mart_tickers(raw_records(spark, root)), work_dir(spark, "mart_tickers"))


def mart_daily_prices(spark: SparkSession, root: str) -> DataFrame:
    return M.publish(M.mart_daily_prices(raw_records(spark, root)), work_dir(spark, "mart_daily_prices"))


def mart_csv_ohlcv(spark: SparkSession, root: str) -> DataFrame:
    return M.publish(M.mart_csv_ohlcv(raw_records(spark, root)), work_dir(spark, "mart_csv_ohlcv"))


def mart_macro_observations(spark: SparkSession, root: str) -> DataFrame:
    return M.publish(M.mart_macro_observations(raw_records(spark, root)), work_dir(spark, "mart_macro_observations"))
