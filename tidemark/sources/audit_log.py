"""Retention of the JSON-lines query audit log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.json import get, is_object, kind, parse, text
from tidemark.functions.time import parse_iso_instant

RETENTION_DAYS = 30


def prune_audit_log(lines: DataFrame, now: dt.datetime, days: int = RETENTION_DAYS) -> DataFrame:
    """Lines whose object has a zoned ISO ``timestamp`` at or after ``now - days``; malformed lines dropped."""
    v = parse(F.col("line"))
    ts = F.when(is_object(v) & (kind(get(v, "timestamp")) == "STRING"),
                parse_iso_instant(text(v, "timestamp"), require_zone=True))
    cutoff = F.lit(now - dt.timedelta(days=days)).cast("timestamp")
    return lines.where(ts >= cutoff).select("line_no", "line")


def rewrite_log(kept: DataFrame, path: str) -> None:
    """Write the kept lines as a text log in line order (a range-partitioned sort, no single-task collect)."""
    kept.orderBy("line_no").select("line").write.mode("overwrite").text(path)
