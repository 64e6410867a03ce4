"""Rebuilding the staging models and marts and checking them.

``model_builders`` states every model as a function of its upstream models.
``refresh`` writes each one in full under a run folder in dependency order
(so a mart reads its published staging table instead of re-parsing raw
payloads), counts the rows that fail its declared checks on the way, runs the
checks of keys on the written table and writes the check report beside the
marts. ``MARTS_BY_ENTITY`` says which models an
entity feeds, so an incremental refresh rebuilds only those.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators import quality as Q
from tidemark.operators.rollup import ohlc_daily_rollup
from tidemark.plans import marts as M
from tidemark.plans import staging as S
from tidemark.streaming.paths import move


# Marts that pass their staging model through unchanged share its declared checks.
PASS_THROUGH = {
    "mart_market_snapshots": "stage_coin_markets",
    "mart_global_market": "stage_global_market",
    "mart_global_defi": "stage_global_defi",
    "mart_daily_metrics": "stage_market_chart",
    "mart_tickers": "stage_tickers",
    "mart_daily_prices": "stage_daily_prices",
    "mart_csv_ohlcv": "stage_csv_ohlcv",
    "mart_macro_observations": "stage_macro_series",
}


Builder = Callable[[Callable[[str], DataFrame]], DataFrame]


def model_builders(raw: DataFrame, assets: DataFrame, platforms: DataFrame, mappings: DataFrame
                   ) -> dict[str, Builder]:
    """Each model as a function of ``get``, which returns an upstream model by name.

    Marts read their staging model through ``get``, so a refresh that has already published the staging
    model builds the mart from that Parquet table instead of parsing the raw payloads again.
    """
    builders: dict[str, Builder] = {name: (lambda get, f=f: f(raw)) for name, f in S.STAGING_MODELS.items()}
    builders.update({
        "mart_coins": lambda get: M.coins_from_stage(get("stage_coins")),
        "mart_asset_platforms": lambda get: M.platforms_from_stage(get("stage_asset_platforms")),
        "mart_ohlc_candles": lambda get: ohlc_daily_rollup(get("stage_coin_ohlc")),
        "mart_ohlcv_daily": lambda get: M.ohlcv_from_parts(get("mart_ohlc_candles"), get("stage_market_chart")),
        "mart_order_books": lambda get: M.order_books_from_stage(get("stage_order_books")),
        "mart_curated_assets": lambda get: M.mart_curated_assets(assets),
        "mart_curated_platforms": lambda get: M.mart_curated_platforms(platforms),
        "mart_provider_mappings": lambda get: M.mart_provider_mappings(mappings),
    })
    for mart, stage in PASS_THROUGH.items():
        builders[mart] = lambda get, stage=stage: get(stage)
    return builders


# Which models each raw entity feeds (its staging model and everything built on it).
MARTS_BY_ENTITY: dict[tuple[str, str], tuple[str, ...]] = {
    ("coingecko", "coins_list"): ("stage_coins", "mart_coins"),
    ("coingecko", "asset_platforms_list"): ("stage_asset_platforms", "mart_asset_platforms"),
    ("coingecko", "global"): ("stage_global_market", "mart_global_market"),
    ("coingecko", "global_defi"): ("stage_global_defi", "mart_global_defi"),
    ("coingecko", "coins_markets"): ("stage_coin_markets", "mart_market_snapshots"),
    ("coingecko", "coins_ohlc"): ("stage_coin_ohlc", "mart_ohlc_candles", "mart_ohlcv_daily"),
    ("coingecko", "coins_market_chart"): ("stage_market_chart", "mart_daily_metrics", "mart_ohlcv_daily"),
    ("ccxt", "ticker"): ("stage_tickers", "mart_tickers"),
    ("ccxt", "order_book"): ("stage_order_books", "mart_order_books"),
    ("alphavantage", "time_series_daily"): ("stage_daily_prices", "mart_daily_prices"),
    ("csv_import", "ohlcv"): ("stage_csv_ohlcv", "mart_csv_ohlcv"),
    ("csv_import", "fred_series"): ("stage_macro_series", "mart_macro_observations"),
}


def checks_of(model: str) -> tuple:
    """Declared checks of a model."""
    return Q.MODEL_CHECKS.get(model) or Q.MODEL_CHECKS.get(PASS_THROUGH.get(model, ""), ())


# Upstream models of each mart (staging models and the curated marts read only tables).
DEPENDS: dict[str, tuple[str, ...]] = {
    "mart_coins": ("stage_coins",),
    "mart_asset_platforms": ("stage_asset_platforms",),
    "mart_ohlc_candles": ("stage_coin_ohlc",),
    "mart_ohlcv_daily": ("mart_ohlc_candles", "stage_market_chart"),
    "mart_order_books": ("stage_order_books",),
    **{mart: (stage,) for mart, stage in PASS_THROUGH.items()},
}

# Independent models are published concurrently; Spark schedules the jobs of several driver threads at once.
PARALLEL_JOBS = 8


def _closure(names: Iterable[str], given: Iterable[str] = ()) -> list[str]:
    """The models and all that they are built from, except what is given."""
    out: list[str] = []

    def visit(n: str) -> None:
        if n in given or n in out:
            return
        for d in DEPENDS.get(n, ()):
            visit(d)
        out.append(n)

    for n in names:
        visit(n)
    return out


def check_report(models: dict[str, DataFrame], counted: dict[str, dict[str, int]]) -> DataFrame:
    """(model, check, failures) for the declared checks of the given built models.

    ``counted`` holds the row-level counts of models taken while they were written.

    Each model's report is a handful of rows (one per declared check), computed concurrently and gathered on
    the driver; its size depends on the number of checks, never on the data.
    """
    checked = [(name, df) for name, df in models.items() if checks_of(name)]
    spark = checked[0][1].sparkSession

    def one(item):
        name, df = item
        return [tuple(r) for r in Q.check_report(df, checks_of(name), name, counted.get(name)).collect()]

    with ThreadPoolExecutor(max_workers=PARALLEL_JOBS) as pool:
        rows = [row for part in pool.map(one, checked) for row in part]
    return spark.createDataFrame(rows, "model string, check string, failures bigint")


def models_fed_by(entities: Iterable[tuple[str, str]]) -> list[str]:
    """The models that the given (source, entity) pairs feed."""
    return list(dict.fromkeys(name for pair in entities for name in MARTS_BY_ENTITY.get(pair, ())))


def refresh(builders: dict[str, Builder], run_dir: str, only: Iterable[str] | None = None,
            given: dict[str, DataFrame] | None = None) -> DataFrame:
    """Build the selected models in full, check them, and publish them with the report as the new folder ``run_dir``.

    Models are built in dependency waves, the models of a wave concurrently; each model reads its upstream models
    from their stored tables. ``given`` holds upstream models that are stored already. All is built in a folder
    beside ``run_dir`` that takes its name at the end, so no mart is seen without its report. Returns the report.
    """
    building = f"{run_dir}.building-{uuid.uuid4().hex}"
    wanted = list(builders) if only is None else [n for n in builders if n in set(only)]
    published: dict[str, DataFrame] = dict(given or {})
    todo = _closure(wanted, published)
    counted: dict[str, dict[str, int]] = {}

    def get(name: str) -> DataFrame:
        return published[name]

    def build(name: str) -> tuple[str, DataFrame]:
        df = builders[name](get)
        counted[name] = Q.write_counted(df, f"{building}/{name}", checks_of(name))
        return name, df.sparkSession.read.parquet(f"{building}/{name}")

    with ThreadPoolExecutor(max_workers=PARALLEL_JOBS) as pool:
        while any(n not in published for n in todo):
            wave = [n for n in todo if n not in published and all(d in published for d in DEPENDS.get(n, ()))]
            for name, df in pool.map(build, wave):
                published[name] = df
    report = check_report({n: published[n] for n in wanted if checks_of(n)}, counted)
    spark = next(iter(published.values())).sparkSession
    report.write.parquet(f"{building}/_check_report")
    move(spark, building, run_dir)
    return spark.read.parquet(f"{run_dir}/_check_report").select("model", "check", F.col("failures"))
