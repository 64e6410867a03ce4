"""Staging models: typed, deduplicated views over the raw table.

Every model reads the valid rows of one source and entity, parses the payload
once into a variant, reads fields as text (empty text is null) and casts them,
then keeps the newest row per declared grain: latest ``extracted_at``, then
latest ``loaded_at``, then greatest raw id. Each model also carries the
lineage columns ``raw_record_id, source_record_id, extracted_at, loaded_at,
batch_id, raw_payload``.

The functions take the raw table as a DataFrame and return lazy DataFrames, so
a mart built on them is one Catalyst plan from the Parquet scan up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import json as J
from tidemark.functions.numbers import number_text
from tidemark.functions.time import parse_iso_instant
from tidemark.operators.latest import latest_per_grain
from tidemark.sources.tables import raw_entity

PRICE = "decimal(36,18)"
AMOUNT = "decimal(38,8)"

NEWEST_FIRST = ["extracted_at", "loaded_at", "raw_record_id"]
LINEAGE = ["raw_record_id", "source_record_id", "extracted_at", "loaded_at", "batch_id", "raw_payload"]


def _parsed(raw: DataFrame, source: str, entity: str) -> DataFrame:
    """Valid rows of one entity with the payload parsed once (column ``_v``) and lineage renamed."""
    return raw_entity(raw, source, entity).select(
        F.col("id").alias("raw_record_id"),
        "source_record_id",
        "observed_at",
        "extracted_at",
        "loaded_at",
        "batch_id",
        F.col("payload").alias("raw_payload"),
        J.parse("payload").alias("_v"),
    )


def _lineage() -> list[Column]:
    return [F.col(c) for c in LINEAGE]


def _V() -> Column:
    return F.col("_v")


def stage_coins(raw: DataFrame) -> DataFrame:
    df = _parsed(raw, "coingecko", "coins_list").select(
        J.typed(_V(), "id", "string").alias("coin_id"),
        J.typed(_V(), "symbol", "string").alias("coin_symbol"),
        J.typed(_V(), "name", "string").alias("coin_name"),
        *_lineage(),
    )
    return latest_per_grain(df, ["coin_id"], NEWEST_FIRST)


def stage_asset_platforms(raw: DataFrame) -> DataFrame:
    df = _parsed(raw, "coingecko", "asset_platforms_list").select(
        J.typed(_V(), "id", "string").alias("asset_platform_id"),
        J.typed(_V(), "name", "string").alias("asset_platform_name"),
        *_lineage(),
    )
    return latest_per_grain(df, ["asset_platform_id"], NEWEST_FIRST)


def stage_global_market(raw: DataFrame) -> DataFrame:
    df = _parsed(raw, "coingecko", "global").select(
        "source_record_id",
        "extracted_at",
        J.typed(_V(), "active_cryptocurrencies", "int").alias("active_cryptocurrencies"),
        J.typed(_V(), "markets", "int").alias("markets"),
        J.typed(_V(), "$.total_market_cap.usd", AMOUNT).alias("total_market_cap_usd"),
        "loaded_at",
        "raw_record_id",
        "batch_id",
        "raw_payload",
    )
    return latest_per_grain(df, ["source_record_id", "extracted_at"], ["loaded_at", "raw_record_id"])


def stage_global_defi(raw: DataFrame) -> DataFrame:
    df = _parsed(raw, "coingecko", "global_defi").select(
        "source_record_id",
        "extracted_at",
        J.typed(_V(), "defi_market_cap", AMOUNT).alias("defi_market_cap"),
        J.typed(_V(), "eth_market_cap", AMOUNT).alias("eth_market_cap"),
        J.typed(_V(), "defi_to_eth_ratio", PRICE).alias("defi_to_eth_ratio"),
        "loaded_at",
        "raw_record_id",
        "batch_id",
        "raw_payload",
    )
    return latest_per_grain(df, ["source_record_id", "extracted_at"], ["loaded_at", "raw_record_id"])


def stage_coin_markets(raw: DataFrame) -> DataFrame:
    df = _parsed(raw, "coingecko", "coins_markets").select(
        J.typed(_V(), "id", "string").alias("coin_id"),
        J.typed(_V(), "symbol", "string").alias("coin_symbol"),
        J.typed(_V(), "name", "string").alias("coin_name"),
        J.typed(_V(), "current_price", PRICE).alias("current_price_usd"),
        J.typed(_V(), "market_cap", AMOUNT).alias("market_cap_usd"),
        J.typed(_V(), "market_cap_rank", "int").alias("market_cap_rank"),
        J.typed(_V(), "total_volume", AMOUNT).alias("total_volume_usd"),
        J.typed(_V(), "price_change_percentage_24h", PRICE).alias("price_change_percentage_24h"),
        J.typed(_V(), "circulating_supply", AMOUNT).alias("circulating_supply"),
        J.typed(_V(), "total_supply", AMOUNT).alias("total_supply"),
        "observed_at",
        *_lineage(),
    )
    return latest_per_grain(df, ["coin_id", "observed_at"], NEWEST_FIRST)


def stage_coin_ohlc(raw: DataFrame) -> DataFrame:
    return latest_per_grain(candle_captures(raw), ["coin_id", "vs_currency", "observed_at"], NEWEST_FIRST)


def candle_captures(raw: DataFrame) -> DataFrame:
    """Typed candles as captured, older captures of the same candle included."""
    return _parsed(raw, "coingecko", "coins_ohlc").select(
        J.typed(_V(), "coin_id", "string").alias("coin_id"),
        J.typed(_V(), "vs_currency", "string").alias("vs_currency"),
        J.typed(_V(), "days", "int").alias("days"),
        F.coalesce(J.typed(_V(), "interval", "string"), F.lit("provider_default")).alias("interval"),
        J.typed(_V(), "timestamp_ms", "bigint").alias("timestamp_ms"),
        J.typed(_V(), "open", PRICE).alias("open"),
        J.typed(_V(), "high", PRICE).alias("high"),
        J.typed(_V(), "low", PRICE).alias("low"),
        J.typed(_V(), "close", PRICE).alias("close"),
        "observed_at",
        *_lineage(),
    )


def stage_market_chart(raw: DataFrame) -> DataFrame:
    df = _parsed(raw, "coingecko", "coins_market_chart").select(
        J.typed(_V(), "coin_id", "string").alias("coin_id"),
        J.typed(_V(), "vs_currency", "string").alias("vs_currency"),
        J.typed(_V(), "days", "int").alias("days"),
        J.typed(_V(), "interval", "string").alias("interval"),
        J.typed(_V(), "timestamp_ms", "bigint").alias("timestamp_ms"),
        J.typed(_V(), "price", PRICE).alias("price"),
        J.typed(_V(), "market_cap", AMOUNT).alias("market_cap"),
        J.typed(_V(), "total_volume", AMOUNT).alias("total_volume"),
        "observed_at",
        *_lineage(),
    )
    return latest_per_grain(df, ["coin_id", "vs_currency", "interval", "observed_at"], NEWEST_FIRST)


def stage_tickers(raw: DataFrame) -> DataFrame:
    df = _parsed(raw, "ccxt", "ticker").select(
        J.typed(_V(), "exchange_id", "string").alias("exchange_id"),
        J.typed(_V(), "symbol", "string").alias("symbol"),
        J.typed(_V(), "base_asset", "string").alias("base_asset"),
        J.typed(_V(), "quote_asset", "string").alias("quote_asset"),
        J.typed(_V(), "timestamp", "bigint").alias("timestamp_ms"),
        parse_iso_instant(J.typed(_V(), "datetime", "string")).alias("provider_datetime"),
        J.typed(_V(), "bid", PRICE).alias("bid"),
        J.typed(_V(), "ask", PRICE).alias("ask"),
        J.typed(_V(), "last", PRICE).alias("last_price"),
        J.typed(_V(), "open", PRICE).alias("open_price"),
        J.typed(_V(), "high", PRICE).alias("high_price"),
        J.typed(_V(), "low", PRICE).alias("low_price"),
        J.typed(_V(), "close", PRICE).alias("close_price"),
        J.typed(_V(), "base_volume", AMOUNT).alias("base_volume"),
        J.typed(_V(), "quote_volume", AMOUNT).alias("quote_volume"),
        J.typed(_V(), "vwap", PRICE).alias("vwap"),
        J.typed(_V(), "percentage", PRICE).alias("percentage"),
        "observed_at",
        *_lineage(),
    )
    return latest_per_grain(df, ["exchange_id", "symbol", "observed_at"], NEWEST_FIRST)


def stage_order_books(raw: DataFrame) -> DataFrame:
    df = _parsed(raw, "ccxt", "order_book").select(
        J.typed(_V(), "exchange_id", "string").alias("exchange_id"),
        J.typed(_V(), "symbol", "string").alias("symbol"),
        J.typed(_V(), "base_asset", "string").alias("base_asset"),
        J.typed(_V(), "quote_asset", "string").alias("quote_asset"),
        J.typed(_V(), "limit", "int").alias("order_book_limit"),
        J.typed(_V(), "timestamp", "bigint").alias("timestamp_ms"),
        parse_iso_instant(J.typed(_V(), "datetime", "string")).alias("provider_datetime"),
        J.blank_to_null(number_text(J.get(_V(), "nonce"))).alias("nonce"),
        J.typed(_V(), "best_bid", PRICE).alias("best_bid"),
        J.typed(_V(), "best_ask", PRICE).alias("best_ask"),
        J.json_text(_V(), "bids").alias("bids"),
        J.json_text(_V(), "asks").alias("asks"),
        "observed_at",
        *_lineage(),
    )
    return latest_per_grain(df, ["exchange_id", "symbol", "observed_at"], NEWEST_FIRST)


def stage_daily_prices(raw: DataFrame) -> DataFrame:
    """Every valid equity bar, revisions included: this model declares a grain it does not enforce."""
    return _parsed(raw, "alphavantage", "time_series_daily").select(
        "raw_record_id",
        J.typed(_V(), "symbol", "string").alias("symbol"),
        J.typed(_V(), "trading_date", "date").alias("trading_date"),
        J.typed(_V(), "1. open", PRICE).alias("open_price"),
        J.typed(_V(), "2. high", PRICE).alias("high_price"),
        J.typed(_V(), "3. low", PRICE).alias("low_price"),
        J.typed(_V(), "4. close", PRICE).alias("close_price"),
        J.typed(_V(), "5. volume", "bigint").alias("volume"),
        "observed_at",
        "source_record_id",
        "extracted_at",
        "loaded_at",
        "batch_id",
        "raw_payload",
    )


def stage_csv_ohlcv(raw: DataFrame) -> DataFrame:
    """CSV candles, newest import per asset and timestamp text (the text, not its parsed instant)."""
    df = _parsed(raw, "csv_import", "ohlcv").select(
        J.typed(_V(), "$._meta.identity.asset_slug", "string").alias("asset_slug"),
        J.typed(_V(), "timestamp", "string").alias("_timestamp_text"),
        J.typed(_V(), "name", "string").alias("source_asset_id"),
        parse_iso_instant(J.typed(_V(), "timeOpen", "string")).alias("time_open"),
        parse_iso_instant(J.typed(_V(), "timeClose", "string")).alias("time_close"),
        parse_iso_instant(J.typed(_V(), "timeHigh", "string")).alias("time_high"),
        parse_iso_instant(J.typed(_V(), "timeLow", "string")).alias("time_low"),
        parse_iso_instant(J.typed(_V(), "timestamp", "string")).alias("observed_at"),
        J.typed(_V(), "open", PRICE).alias("open"),
        J.typed(_V(), "high", PRICE).alias("high"),
        J.typed(_V(), "low", PRICE).alias("low"),
        J.typed(_V(), "close", PRICE).alias("close"),
        J.typed(_V(), "volume", AMOUNT).alias("volume"),
        J.typed(_V(), "marketCap", AMOUNT).alias("market_cap"),
        J.typed(_V(), "circulatingSupply", AMOUNT).alias("circulating_supply"),
        *_lineage(),
    )
    return latest_per_grain(df, ["asset_slug", "_timestamp_text"], NEWEST_FIRST).drop("_timestamp_text")


def stage_macro_series(raw: DataFrame) -> DataFrame:
    """Long-form macro observations; the value sits under the key named by the series id."""
    base = _parsed(raw, "csv_import", "fred_series")
    series_id = J.typed(_V(), "$._meta.identity.series_id", "string")
    # the value sits under the key the series id names: read it from the parsed payload with a computed path;
    # a key holding quote or backslash characters is looked up in a text map instead
    by_path = F.try_variant_get(_V(), F.concat(F.lit('$["'), series_id, F.lit('"]')), "string")
    by_map = F.try_element_at(F.from_json(F.col("raw_payload"), "map<string,string>"), series_id)
    value_text = F.when(series_id.rlike(r'["\\]'), by_map).otherwise(by_path)
    df = base.select(
        series_id.alias("series_id"),
        J.typed(_V(), "observation_date", "string").alias("_date_text"),
        J.blank_to_null(value_text).try_cast(PRICE).alias("value"),
        *_lineage(),
    )
    df = latest_per_grain(df, ["series_id", "_date_text"], NEWEST_FIRST)
    return df.select(
        "series_id",
        F.col("_date_text").try_cast("date").alias("observation_date"),
        "value",
        *LINEAGE,
    )


STAGING_MODELS = {
    "stage_coins": stage_coins,
    "stage_asset_platforms": stage_asset_platforms,
    "stage_global_market": stage_global_market,
    "stage_global_defi": stage_global_defi,
    "stage_coin_markets": stage_coin_markets,
    "stage_coin_ohlc": stage_coin_ohlc,
    "stage_market_chart": stage_market_chart,
    "stage_tickers": stage_tickers,
    "stage_order_books": stage_order_books,
    "stage_daily_prices": stage_daily_prices,
    "stage_csv_ohlcv": stage_csv_ohlcv,
    "stage_macro_series": stage_macro_series,
}
