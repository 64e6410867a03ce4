"""Declarative data checks.

Each check returns the offending rows (an empty result passes):

* ``NotNull``: one row per (row id, column) with a null;
* ``Unique``: non-null values occurring more than once, with their count;
* ``UniqueGrain``: key tuples occurring more than once (nulls group together);
* ``AcceptedValues``: non-null values outside a list, grouped by value;
* ``Expression``: rows whose predicate is false (a null predicate passes).

``check_report`` runs a model's declared checks as one summary table
``(model, check, failures)``: all row-level checks share a single scan with
``count_if`` aggregates, and every key check is one grouped aggregate with
map-side combine. ``write_counted`` takes the row-level counts while a model
is written, so its report needs no scan for them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


@dataclass(frozen=True)
class NotNull:
    column: str

    @property
    def name(self) -> str:
        return f"not_null:{self.column}"


@dataclass(frozen=True)
class Unique:
    column: str

    @property
    def name(self) -> str:
        return f"unique:{self.column}"


@dataclass(frozen=True)
class UniqueGrain:
    columns: tuple[str, ...]

    @property
    def name(self) -> str:
        return "unique_grain:" + ",".join(self.columns)


@dataclass(frozen=True)
class AcceptedValues:
    column: str
    values: tuple = field(default_factory=tuple)

    @property
    def name(self) -> str:
        return f"accepted_values:{self.column}"


@dataclass(frozen=True)
class Expression:
    label: str
    predicate: str

    @property
    def name(self) -> str:
        return f"expression:{self.label}"


# --- offending rows ---------------------------------------------------------------------------------

def check_not_null(df: DataFrame, columns: Sequence[str], row_id: str) -> DataFrame:
    """One row per (row id, column) where that column is null, in a single pass over ``df``."""
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])
    nulls = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]), lambda x: x.isNotNull())
    return df.where(any_null).select(F.col(row_id).alias(row_id), F.explode(nulls).alias("column"))


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values occurring more than once, with ``occurrences``."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_unique_grain(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Key tuples occurring more than once, with ``row_count``; null values group together."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1)


def check_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Non-null values outside ``values``, one row per value with its count."""
    c = F.col(column)
    return (
        df.where(c.isNotNull() & ~c.isin(list(values)))
        .groupBy(F.lit(column).alias("column"), c.cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def check_expression(df: DataFrame, predicate: str | Column) -> DataFrame:
    """Rows where the predicate is false; a null predicate passes."""
    p = F.expr(predicate) if isinstance(predicate, str) else predicate
    return df.where(~F.coalesce(p, F.lit(True)))


# --- a model's declared checks as one report --------------------------------------------------------

def row_counts(checks: Sequence) -> list[Column]:
    """For each row-level check, the number of rows that fail it, as an aggregate that has the check's name."""
    counts = []
    for c in checks:
        if isinstance(c, NotNull):
            fails = F.col(c.column).isNull()
        elif isinstance(c, AcceptedValues):
            fails = ~F.col(c.column).isin(list(c.values))
        elif isinstance(c, Expression):
            fails = ~F.coalesce(F.expr(c.predicate), F.lit(True))
        else:
            continue
        counts.append(F.count_if(fails).alias(c.name))
    return counts


def write_counted(df: DataFrame, path: str, checks: Sequence) -> dict[str, int]:
    """Write the rows as Parquet to ``path``; how many of them fail each row-level check, counted on the way.

    The counts are taken in the stage that writes. A task of it that runs again after a lost executor counts once.
    """
    counts = row_counts(checks)
    if not counts:
        df.write.parquet(path)
        return {}
    seen = Observation()
    df.observe(seen, *counts).write.parquet(path)
    return seen.get


def check_report(df: DataFrame, checks: Sequence, model: str, counted: Mapping[str, int] | None = None) -> DataFrame:
    """``(model, check, failures)`` for every declared check, passing ones included.

    ``counted`` is what ``write_counted`` found for these rows; without it they are scanned for the row-level checks.
    """
    spark = df.sparkSession
    if counted is None:
        counts = row_counts(checks)
        counted = df.agg(*counts).first().asDict() if counts else {}
    known, parts = [], []
    for c in checks:
        if isinstance(c, Unique):
            bad = check_unique(df, c.column)
        elif isinstance(c, UniqueGrain):
            bad = check_unique_grain(df, list(c.columns))
        elif isinstance(c, AcceptedValues) and counted[c.name]:
            # This check reports values, not rows.
            bad = check_accepted_values(df, c.column, c.values)
        else:
            known.append((c.name, counted[c.name]))
            continue
        parts.append(bad.agg(F.count(F.lit(1)).alias("failures")).select(F.lit(c.name).alias("check"), "failures"))
    report = reduce(DataFrame.unionByName, parts, spark.createDataFrame(known, "check string, failures bigint"))
    return report.select(F.lit(model).alias("model"), "check", F.col("failures").cast("bigint").alias("failures"))


def run_checks(df: DataFrame, checks: Sequence, model: str) -> list[tuple[str, int]]:
    """Run the checks now and return ``(check, failures)`` pairs (a small driver-side summary)."""
    return [(r["check"], int(r["failures"])) for r in check_report(df, checks, model).collect()]


# --- declared checks of the models ------------------------------------------------------------------

LINEAGE_NOT_NULL = (NotNull("raw_record_id"), NotNull("extracted_at"), NotNull("loaded_at"), NotNull("batch_id"))

MODEL_CHECKS: dict[str, tuple] = {
    "stage_coins": (NotNull("coin_id"), UniqueGrain(("coin_id",)), *LINEAGE_NOT_NULL),
    "stage_asset_platforms": (NotNull("asset_platform_id"), UniqueGrain(("asset_platform_id",)), *LINEAGE_NOT_NULL),
    "stage_global_market": (NotNull("source_record_id"), UniqueGrain(("source_record_id", "extracted_at")),
                            *LINEAGE_NOT_NULL),
    "stage_global_defi": (NotNull("source_record_id"), UniqueGrain(("source_record_id", "extracted_at")),
                          *LINEAGE_NOT_NULL),
    "stage_coin_markets": (NotNull("coin_id"), UniqueGrain(("coin_id", "observed_at")),
                           Expression("price_non_negative", "current_price_usd >= 0"), *LINEAGE_NOT_NULL),
    "stage_coin_ohlc": (NotNull("coin_id"), NotNull("vs_currency"), NotNull("observed_at"),
                        UniqueGrain(("coin_id", "vs_currency", "observed_at")), *LINEAGE_NOT_NULL),
    "stage_market_chart": (NotNull("coin_id"), NotNull("vs_currency"), NotNull("observed_at"),
                           UniqueGrain(("coin_id", "vs_currency", "interval", "observed_at")), *LINEAGE_NOT_NULL),
    "stage_tickers": (NotNull("exchange_id"), NotNull("symbol"), NotNull("observed_at"),
                      UniqueGrain(("exchange_id", "symbol", "observed_at")), *LINEAGE_NOT_NULL),
    "stage_order_books": (NotNull("exchange_id"), NotNull("symbol"), NotNull("observed_at"),
                          UniqueGrain(("exchange_id", "symbol", "observed_at")), *LINEAGE_NOT_NULL),
    "stage_daily_prices": (NotNull("symbol"), NotNull("trading_date"), UniqueGrain(("symbol", "trading_date")),
                           *LINEAGE_NOT_NULL),
    "stage_csv_ohlcv": (NotNull("asset_slug"), NotNull("observed_at"), UniqueGrain(("asset_slug", "observed_at")),
                        *LINEAGE_NOT_NULL),
    "stage_macro_series": (NotNull("series_id"), NotNull("observation_date"),
                           UniqueGrain(("series_id", "observation_date")), *LINEAGE_NOT_NULL),
    "mart_ohlc_candles": (NotNull("coin_id"), NotNull("vs_currency"), NotNull("observed_at"),
                          UniqueGrain(("coin_id", "vs_currency", "observed_at")),
                          AcceptedValues("days", (30,)), AcceptedValues("interval", ("daily",)),
                          Expression("midnight_aligned", "observed_at = date_trunc('day', observed_at)"),
                          *LINEAGE_NOT_NULL),
    "mart_ohlcv_daily": (NotNull("coin_id"), NotNull("vs_currency"), NotNull("observed_at"),
                         UniqueGrain(("coin_id", "vs_currency", "observed_at")),
                         Expression("midnight_aligned", "observed_at = date_trunc('day', observed_at)"),
                         *LINEAGE_NOT_NULL),
    "mart_coins": (NotNull("coin_id"), Unique("coin_id"), NotNull("raw_record_id")),
    "mart_asset_platforms": (NotNull("id"), Unique("id"), NotNull("raw_record_id")),
    "mart_order_books": (NotNull("exchange_id"), NotNull("symbol"), NotNull("observed_at"),
                         UniqueGrain(("exchange_id", "symbol", "observed_at")), *LINEAGE_NOT_NULL),
    "mart_curated_assets": (NotNull("internal_asset_id"), Unique("internal_asset_id")),
    "mart_curated_platforms": (NotNull("internal_asset_platform_id"), Unique("internal_asset_platform_id")),
    "mart_provider_mappings": (NotNull("internal_asset_id"), NotNull("provider_source"),
                               UniqueGrain(("provider_source", "provider_asset_id"))),
}

OHLCV_DAILY_CHECKS = MODEL_CHECKS["mart_ohlcv_daily"]
CURATED_ASSETS_CHECKS = MODEL_CHECKS["mart_curated_assets"]
CURATED_PLATFORMS_CHECKS = MODEL_CHECKS["mart_curated_platforms"]
PROVIDER_MAPPINGS_CHECKS = MODEL_CHECKS["mart_provider_mappings"]
