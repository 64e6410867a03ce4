"""Records and outcomes of captured responses against a plain reading of each body in Python."""

import datetime as dt
import hashlib
import json
from collections import Counter, defaultdict

import pytest
from tidemark import jobs
from tidemark.operators import landing as L
from tidemark.sources.tables import raw_records, read_table

EPOCH = dt.datetime(1970, 1, 1)


def _number(x):
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def _ms(x):
    return EPOCH + dt.timedelta(milliseconds=int(x))


def _iso(text):
    return dt.datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(dt.timezone.utc).replace(tzinfo=None)


def _readable(text):
    try:
        return bool(_iso(text))
    except ValueError:
        return False


def _time_text(at):
    return at.strftime("%Y-%m-%dT%H:%M:%S") + (f".{at.microsecond:06d}" if at.microsecond else "") + "+00:00"


def _id(item):
    return None if item.get("id") is None else str(item["id"])


def read_body(r, markets):
    """None for a failed response, else its records as (source_record_id, observed_at, payload)."""
    try:
        v = json.loads(r.body)
    except ValueError:
        return None
    if not isinstance(v, (dict, list)) or isinstance(v, dict) and {"Error Message", "Information", "Note"} & set(v):
        return None
    p = r.params
    if r.entity in ("coins_list", "asset_platforms_list", "coins_markets"):
        if not isinstance(v, list) or not all(isinstance(x, dict) for x in v):
            return None
        if r.entity != "coins_markets":
            return [(_id(x), None, x) for x in v]
        seen = [x["last_updated"] if isinstance(x.get("last_updated"), str) else None for x in v]
        if any(s is not None and not _readable(s) for s in seen):
            return None
        return [(_id(x), s and _iso(s), x) for x, s in zip(v, seen)]
    if r.entity in ("global", "global_defi"):
        data = v.get("data") if isinstance(v, dict) else None
        return [(r.entity, None, data)] if isinstance(data, dict) else None
    if r.entity == "time_series_daily":
        days = v.get("Time Series (Daily)") if isinstance(v, dict) else None
        if not isinstance(days, dict):
            return None
        symbol = p.get("symbol")
        return [(symbol and hashlib.sha256(json.dumps([symbol, day], separators=(",", ":")).encode()).hexdigest(), None,
                 bar | {"symbol": symbol, "trading_date": day}) for day, bar in days.items()]
    if r.entity == "coins_ohlc":
        if not isinstance(v, list) or not all(isinstance(x, list) and len(x) == 5 and all(map(_number, x)) for x in v):
            return None
        return [(f"{p['coin_id']}|{p['vs_currency']}|{int(x[0])}", _ms(x[0]),
                 {"coin_id": p["coin_id"], "vs_currency": p["vs_currency"], "days": 30, "interval": "4h", "timestamp_ms": int(x[0])}
                 | dict(zip(("open", "high", "low", "close"), map(float, x[1:])))) for x in v]
    if r.entity == "coins_market_chart":
        names = {"prices": "price", "market_caps": "market_cap", "total_volumes": "total_volume"}
        series = [v.get(n) if isinstance(v, dict) else None for n in names]
        if not all(isinstance(s, list) and all(isinstance(x, list) and len(x) == 2 and all(map(_number, x)) for x in s)
                   for s in series):
            return None
        by_time = [{int(ms): float(x) for ms, x in s} for s in series]
        if not set(by_time[0]) == set(by_time[1]) == set(by_time[2]):
            return None
        return [(f"{p['coin_id']}|{p['vs_currency']}|daily|{ms}", _ms(ms),
                 {"coin_id": p["coin_id"], "vs_currency": p["vs_currency"], "days": 90, "interval": "daily", "timestamp_ms": ms}
                 | {out: s[ms] for out, s in zip(names.values(), by_time)}) for ms in by_time[0]]
    if r.entity in ("ticker", "order_book"):
        if not isinstance(v, dict):
            return None
        ts, text = v.get("timestamp"), v.get("datetime")
        if not _number(ts) and isinstance(text, str) and not _readable(text):
            return None
        at = _ms(ts) if _number(ts) else _iso(text) if isinstance(text, str) else r.fetched_at
        market = markets.get((p.get("exchange_id"), p.get("symbol"))) if r.source == "ccxt" else None
        if market is None:
            return []
        own = {"exchange_id": p["exchange_id"], "symbol": p["symbol"], "base_asset": market.base_asset,
               "quote_asset": market.quote_asset, "raw_response": v}
        if r.entity == "ticker":
            renamed = {"baseVolume": "base_volume", "quoteVolume": "quote_volume"}
            own |= {renamed.get(k, k): v.get(k) for k in ("timestamp", "datetime", "bid", "ask", "last", "open", "high", "low",
                                                          "close", "baseVolume", "quoteVolume", "vwap", "percentage")}
        else:
            sides = {side: [x[:2] for x in v.get(side) or [] if isinstance(x, list) and len(x) > 1 and all(map(_number, x[:2]))]
                     if isinstance(v.get(side), list) else [] for side in ("bids", "asks")}
            best = {f"best_{s[:-1]}": float(x[0][0]) if x else None for s, x in sides.items()}
            own |= {k: v.get(k) for k in ("timestamp", "datetime", "nonce")} | sides | best | {"limit": market.order_book_limit}
        return [("|".join([r.entity, p["exchange_id"], p["symbol"], _time_text(at)]), at, own)]
    return []


def read_responses(responses, markets):
    """Outcome per response, and all records, with the pages of each capture cut after the first short one."""
    captures = defaultdict(dict)
    for r in responses:
        if r.entity == "coins_markets" and r.page:
            captures[r.fetched_at][r.page] = r
    kept = set()
    for pages in captures.values():
        page = 1
        while page in pages:
            kept.add(pages[page].response_id)
            try:
                size = len(v) if isinstance(v := json.loads(pages[page].body), list) else 0
            except ValueError:
                size = 0
            if size < int(pages[page].params["per_page"]):
                break
            page += 1
    outcomes, records = {}, []
    for r in responses:
        found = read_body(r, markets)
        if r.entity == "coins_markets" and r.response_id not in kept:
            found = None if capture_error(r.body) else []
        outcomes[r.response_id] = ("failed" if found is None else "records" if found else "none", len(found or []))
        records += [(r.response_id, *x[:2], json.dumps(x[2], sort_keys=True)) for x in found or []]
    return outcomes, records


def capture_error(body):
    try:
        v = json.loads(body)
    except ValueError:
        return True
    return not isinstance(v, (dict, list)) or isinstance(v, dict) and bool({"Error Message", "Information", "Note"} & set(v))


# Made-up bodies that a source could send on a bad day.
ODD_BODIES = [
    ("coins_list", '[{"id": "a", "x": 100.0}, {"id": "a", "x": 100.0}]'), ("coins_list", '[{"id": "a"}, 3]'), ("coins_list", "{}"),
    ("coins_list", "[]"), ("global", '{"data": [1]}'), ("global", '{"data": {"n": 1.0, "s": "q\\"uote", "u": null}}'),
    ("coins_ohlc", "[[1000, 1, 2, 3, 4], [2000.7, 1.5, 2, 3, 4]]"), ("coins_ohlc", '[[1000, 1, 2, 3, "4"]]'),
    ("coins_ohlc", "[[1000, 1, 2, 3, true]]"), ("coins_ohlc", "[[1000, 1, 2, 3]]"), ("coins_ohlc", "[]"),
    ("coins_market_chart", '{"prices": [[1, 1], [1, 2]], "market_caps": [[1, 3]], "total_volumes": [[1, 4.0]]}'),
    ("coins_market_chart", '{"prices": [[1, 1]], "market_caps": [[2, 3]], "total_volumes": [[1, 4]]}'),
    ("coins_market_chart", '{"prices": [[1, 1]]}'), ("coins_market_chart", '{"prices": [1], "market_caps": [], "total_volumes": []}'),
    ("time_series_daily", '{"Time Series (Daily)": {"2026-01-05": {"1. open": "5", "n": 7.0, "symbol": "no"}}}'),
    ("time_series_daily", '{"Meta": 1}'), ("time_series_daily", '{"Note": "slow down"}'), ("time_series_daily", "<html>"),
    ("ticker", "[]"), ("ticker", '{"timestamp": 5000, "bid": 1.0, "datetime": "bad"}'), ("ticker", '{"datetime": "soon"}'),
    ("ticker", '{"datetime": "2026-01-05T01:00:00+01:00", "last": "7", "percentage": true}'), ("ticker", '"text"'),
    ("order_book", '{"bids": [["1", 2], [3, 4.0, 5], [6], "x"], "asks": {"a": 1}, "nonce": "n1"}'), ("order_book", "{}"),
    ("weather", "{}"),
]


def test_responses_land_once_and_the_summary_adds_up(spark, sf001, tmp_path):
    run = str(tmp_path / "run")
    landed = jobs.land_api_responses(spark, sf001, run).collect()
    ids = {r.id for r in landed}
    assert len(ids) == len(landed) > 0
    assert not ids & {r.id for r in raw_records(spark, sf001).select("id").collect()}
    summary = {(r.source, r.entity): r for r in spark.read.parquet(f"{run}/capture_summary").collect()}
    assert sum(r.inserted for r in summary.values()) == len(landed)
    responses = Counter((r.source, r.entity) for r in read_table(spark, sf001, "api_responses").collect())
    assert {k: r.responses for k, r in summary.items()} == responses
    per_source = spark.read.parquet(f"{run}/source_summary").collect()
    assert sum(r.failed for r in per_source) == sum(r.failed for r in summary.values()) > 0
    assert jobs.land_api_responses(spark, sf001, run).count() == 0
    assert L.read_landed(spark, f"{run}/raw").count() == len(landed)
