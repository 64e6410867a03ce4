"""Small hand-built tables for tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import hashlib
import json

UTC = dt.timezone.utc

RAW_SCHEMA = (
    "id string, source string, entity string, source_record_id string, observed_at timestamp, "
    "extracted_at timestamp, loaded_at timestamp, batch_id string, schema_name string, schema_version string, "
    "is_valid boolean, validation_errors array<struct<path:string,message:string,type:string>>, payload string"
)

EXTRACTED_SCHEMA = (
    "input_seq bigint, source string, entity string, payload string, extracted_at timestamp, "
    "observed_at timestamp, source_record_id string, batch_id string"
)


def t(*args) -> dt.datetime:
    return dt.datetime(*args, tzinfo=UTC)


def raw_row(source, entity, payload, *, observed_at=None, extracted_at, loaded_at=None, source_record_id=None,
            valid=True, batch_id="b1", row_id=None):
    text = payload if isinstance(payload, str) else json.dumps(payload)
    rid = row_id or hashlib.sha256(f"{source}|{entity}|{text}|{extracted_at}".encode()).hexdigest()
    return (rid, source, entity, source_record_id, observed_at, extracted_at, loaded_at or extracted_at, batch_id,
            None, None, valid, [] if valid else [("x", "bad", "float_parsing")], text)


def raw_df(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def extracted_df(spark, rows):
    return spark.createDataFrame(rows, EXTRACTED_SCHEMA)


def candle(coin, close_time, o, h, l_, c, *, interval="4h", days=30, capture=1, currency="usd"):
    """A 4-hour candle raw row; ``capture`` orders captures of the same candle."""
    ms = int(close_time.timestamp() * 1000)
    payload = {"coin_id": coin, "vs_currency": currency, "days": days, "interval": interval, "timestamp_ms": ms,
               "open": o, "high": h, "low": l_, "close": c}
    return raw_row("coingecko", "coins_ohlc", payload, observed_at=close_time,
                   extracted_at=t(2026, 1, 3) + dt.timedelta(hours=capture),
                   source_record_id=f"{coin}|{currency}|{ms}")


def metric(coin, at, price, cap, vol, *, currency="usd", interval="daily"):
    ms = int(at.timestamp() * 1000)
    payload = {"coin_id": coin, "vs_currency": currency, "interval": interval, "days": 90, "timestamp_ms": ms,
               "price": price, "market_cap": cap, "total_volume": vol}
    return raw_row("coingecko", "coins_market_chart", payload, observed_at=at, extracted_at=t(2026, 1, 4),
                   source_record_id=f"{coin}|{currency}|{interval}|{ms}")
