"""Row-set comparison of a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = [
    "raw_records", "extracted_records", "api_responses", "csv_files", "change_records", "audit_lines",
    "curated_assets", "curated_platforms", "asset_mappings", "market_universe",
]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v, json_col: bool = False):
    if v is None:
        return None
    if json_col and isinstance(v, str):
        try:
            return json.dumps(json.loads(v), sort_keys=True)
        except ValueError:
            return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, Decimal):
        return v.normalize() if v != 0 else Decimal(0)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of_spark(df, json_cols=()) -> Counter:
    cols = df.columns
    return Counter(
        tuple(_norm(r[c], c in json_cols) for c in cols) for r in df.collect()
    )


def rows_of_duck(con, sql: str, columns, json_cols=()) -> Counter:
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in columns]
    return Counter(tuple(_norm(row[i], columns[k] in json_cols) for k, i in enumerate(idx)) for row in res.fetchall())


def assert_same_rows(df, con, sql: str, json_cols=()) -> None:
    got = rows_of_spark(df, json_cols)
    want = rows_of_duck(con, sql, df.columns, json_cols)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:2]} extra {list(extra)[:2]}"
    )
