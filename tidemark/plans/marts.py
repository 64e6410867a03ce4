"""Marts: consumer tables built from the staging models and the curated seeds.

Each function is a lazy ``DataFrame -> DataFrame`` step; ``publish`` writes one
in full. The daily OHLCV mart joins daily candles with daily market metrics on
(coin, currency, exact midnight instant); both sides are aggregates whose size
grows with coins times days, so the join is left to Catalyst and AQE (it turns
into a broadcast when the metric side measures small at run time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.rollup import ohlc_daily_rollup
from tidemark.plans import staging as S

LINEAGE = S.LINEAGE


def mart_coins(raw: DataFrame) -> DataFrame:
    """Coins with an upper-case symbol; ``last_seen_at`` is when the current version was first captured."""
    return coins_from_stage(S.stage_coins(raw))


def coins_from_stage(staged: DataFrame) -> DataFrame:
    return staged.select(
        "coin_id",
        "coin_symbol",
        F.upper("coin_symbol").alias("coin_symbol_upper"),
        "coin_name",
        F.col("extracted_at").alias("last_seen_at"),
        "raw_record_id",
    )


def mart_asset_platforms(raw: DataFrame) -> DataFrame:
    return platforms_from_stage(S.stage_asset_platforms(raw))


def platforms_from_stage(staged: DataFrame) -> DataFrame:
    return staged.select(
        F.col("asset_platform_id").alias("id"),
        F.col("asset_platform_name").alias("name"),
        F.col("extracted_at").alias("last_seen_at"),
        "raw_record_id",
    )


def mart_market_snapshots(raw: DataFrame) -> DataFrame:
    return S.stage_coin_markets(raw)


def mart_global_market(raw: DataFrame) -> DataFrame:
    return S.stage_global_market(raw)


def mart_global_defi(raw: DataFrame) -> DataFrame:
    return S.stage_global_defi(raw)


def daily_candles(raw: DataFrame) -> DataFrame:
    """Daily candles rolled up from the staged 4-hour candles (days 30, interval '4h')."""
    return ohlc_daily_rollup(S.stage_coin_ohlc(raw))


def mart_ohlc_candles(raw: DataFrame) -> DataFrame:
    return daily_candles(raw)


def mart_daily_metrics(raw: DataFrame) -> DataFrame:
    return S.stage_market_chart(raw)


def ohlcv_daily(raw: DataFrame) -> DataFrame:
    """Daily candles joined with the daily metric stamped at the same midnight (inner join).

    A day whose metric is not exactly at midnight has no row; ``interval`` is not a join key, so two metric
    intervals at one instant give two rows (the grain check reports it).
    """
    return ohlcv_from_parts(daily_candles(raw), S.stage_market_chart(raw))


def ohlcv_from_parts(daily: DataFrame, staged_metrics: DataFrame) -> DataFrame:
    """The daily OHLCV join of daily candles and staged daily metrics."""
    candles = daily.select(
        "coin_id", "vs_currency", "observed_at", "open", "high", "low", "close", *LINEAGE
    )
    metrics = staged_metrics.select(
        "coin_id", "vs_currency", "observed_at",
        F.col("total_volume").alias("volume"), "market_cap", "price",
    )
    joined = candles.join(metrics, ["coin_id", "vs_currency", "observed_at"], "inner")
    return joined.select(
        "coin_id", "vs_currency", "observed_at", "open", "high", "low", "close",
        "volume", "market_cap", "price", *LINEAGE,
    )


def mart_tickers(raw: DataFrame) -> DataFrame:
    return S.stage_tickers(raw)


def mart_order_books(raw: DataFrame) -> DataFrame:
    """Order books with exact decimal spread and mid price; null when a side is missing; crossed books kept."""
    return order_books_from_stage(S.stage_order_books(raw))


def order_books_from_stage(ob: DataFrame) -> DataFrame:
    spread = (F.col("best_ask") - F.col("best_bid")).cast(S.PRICE)
    mid = ((F.col("best_bid") + F.col("best_ask")) / F.lit(2)).cast(S.PRICE)
    return ob.select(
        "exchange_id", "symbol", "base_asset", "quote_asset", "order_book_limit", "timestamp_ms",
        "provider_datetime", "nonce", "best_bid", "best_ask",
        spread.alias("spread"), mid.alias("mid_price"),
        "bids", "asks", "observed_at", *LINEAGE,
    )


def mart_daily_prices(raw: DataFrame) -> DataFrame:
    return S.stage_daily_prices(raw)


def mart_csv_ohlcv(raw: DataFrame) -> DataFrame:
    return S.stage_csv_ohlcv(raw)


def mart_macro_observations(raw: DataFrame) -> DataFrame:
    return S.stage_macro_series(raw)


def mart_curated_assets(assets: DataFrame) -> DataFrame:
    return assets.select("internal_asset_id", "asset_name", "asset_symbol", "asset_type")


def mart_curated_platforms(platforms: DataFrame) -> DataFrame:
    return platforms.select("internal_asset_platform_id", "asset_platform_name")


def mart_provider_mappings(mappings: DataFrame) -> DataFrame:
    """The curated mapping unchanged: no trimming, empty ids kept, repeated pairs kept (and reported by checks)."""
    return mappings.select("line_no", "internal_asset_id", "provider_source", "provider_asset_id")


def asset_identity_join(ohlcv: DataFrame, mappings: DataFrame, assets: DataFrame) -> DataFrame:
    """Attach curated identity to daily OHLCV rows without dropping unmapped coins.

    The curated tables are hand-maintained dimensions; they are broadcast after a row-count check, and
    joined with a shuffle if they ever outgrow it. A coin mapped twice appears once per mapping row.
    """
    maps = mappings.where(F.col("provider_source") == "coingecko").select(
        F.col("provider_asset_id").alias("coin_id"), "internal_asset_id"
    )
    ident = assets.select("internal_asset_id", "asset_name", "asset_symbol", "asset_type")
    dims = maps.join(ident, "internal_asset_id", "left")
    out = ohlcv.join(dims, "coin_id", "left")
    return out.select(
        "coin_id", "vs_currency", "observed_at", "close", "volume",
        "internal_asset_id", "asset_name", "asset_symbol", "asset_type",
    )


def publish(df: DataFrame, path: str) -> DataFrame:
    """Rebuild a mart in full at ``path`` and return the written table (which also cuts the lineage)."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
