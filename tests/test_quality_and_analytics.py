"""Data checks find planted faults; analytics agree with brute-force pandas versions on the sample tables."""

from decimal import Decimal

import pandas as pd

from builders import candle, raw_df, raw_row, t
from tidemark import jobs
from tidemark.operators import quality as Q
from tidemark.plans import marts as M
from tidemark.plans import staging as S
from tidemark.sources.tables import raw_records


def test_checks_find_planted_faults(spark):
    df = spark.createDataFrame(
        [("a", 1, "x"), ("a", 1, "y"), (None, 2, "z"), (None, 2, None), ("b", -1, "w")],
        "k string, v int, s string")
    assert {(r["k"], r["row_count"]) for r in Q.check_unique_grain(df, ["k", "v"]).collect()} == {("a", 2), (None, 2)}
    assert [(r["value"], r["occurrences"]) for r in Q.check_unique(df, "k").collect()] == [("a", 2)]
    assert Q.check_not_null(df, ["k", "s"], "v").count() == 3
    assert [(r["column"], r["value"], r["rows"]) for r in Q.check_accepted_values(df, "s", ["x", "y", "z"]).collect()] \
        == [("s", "w", 1)]
    assert Q.check_expression(df, "v >= 0").count() == 1
    report = {r["check"]: r["failures"] for r in Q.check_report(
        df, (Q.NotNull("k"), Q.Unique("k"), Q.UniqueGrain(("k", "v")), Q.AcceptedValues("s", ("x",)),
             Q.Expression("positive", "v >= 0")), "m").collect()}
    assert report == {"not_null:k": 2, "unique:k": 1, "unique_grain:k,v": 2, "accepted_values:s": 3,
                      "expression:positive": 1}


def test_checks_counted_during_the_write_report_the_same(spark, tmp_path):
    checks = (Q.NotNull("k"), Q.Unique("k"), Q.UniqueGrain(("k", "v")), Q.AcceptedValues("v", ("a", "b")),
              Q.Expression("short", "length(v) < 3"))
    rows = [(1, "a"), (1, "a"), (None, "c"), (2, "c"), (3, "long"), (4, None), (None, None)]
    df = spark.createDataFrame(rows, "k int, v string").repartition(3)
    for name, part in {"all": df, "none": df.limit(0), "right": df.where("k = 4"), "never": df.where("false")}.items():
        counted = Q.write_counted(part, str(tmp_path / name), checks)
        written = spark.read.parquet(str(tmp_path / name))
        found = sorted(map(tuple, Q.check_report(written, checks, "m", counted).collect()))
        assert found == sorted(map(tuple, Q.check_report(written, checks, "m").collect()))
        assert len(found) == len(checks) and (sum(n for *_, n in found) > 0) == (name == "all")
    assert counted == {"not_null:k": 0, "accepted_values:v": 0, "expression:short": 0}
    report = {check: n for _, check, n in Q.check_report(df, checks, "m").collect()}
    assert report == {"not_null:k": 2, "unique:k": 1, "unique_grain:k,v": 1, "accepted_values:v": 2, "expression:short": 1}


def test_midnight_and_price_checks_on_planted_rows(spark):
    market = raw_row("coingecko", "coins_markets", {"id": "c", "symbol": "c", "name": "C", "current_price": -1},
                     observed_at=t(2026, 1, 1, 5), extracted_at=t(2026, 1, 1, 6))
    df = raw_df(spark, [market, candle("c", t(2026, 1, 1, 4), 1, 2, 0.5, 1.5)])
    assert Q.check_expression(S.stage_coin_markets(df), "current_price_usd >= 0").count() == 1
    assert Q.check_expression(M.daily_candles(df), "observed_at = date_trunc('day', observed_at)").count() == 0


def _ohlcv_pandas(spark, root):
    return M.ohlcv_daily(raw_records(spark, root)).toPandas()


def test_monthly_summary_matches_pandas(spark, sf001):
    base = _ohlcv_pandas(spark, sf001)
    base["month"] = base["observed_at"].dt.to_period("M").dt.to_timestamp().dt.date
    want = base.groupby(["coin_id", "vs_currency", "month"]).agg(
        days=("close", "size"), distinct_batches=("batch_id", "nunique"), high=("high", "max"), low=("low", "min"),
        avg_close=("close", lambda s: float(pd.Series([float(x) for x in s if x is not None]).mean())),
        total_volume=("volume", lambda s: sum(x for x in s if x is not None))).reset_index()
    got = jobs.coin_monthly_summary(spark, sf001).toPandas()
    merged = want.merge(got, on=["coin_id", "vs_currency", "month"], suffixes=("_w", "_g"))
    assert len(merged) == len(want) == len(got)
    for _, r in merged.iterrows():
        assert r["days_w"] == r["days_g"] and r["distinct_batches_w"] == r["distinct_batches_g"]
        assert r["high_w"] == r["high_g"] and r["low_w"] == r["low_g"]
        assert abs(r["avg_close_w"] - r["avg_close_g"]) < 1e-9 * max(1.0, abs(r["avg_close_w"]))
        assert r["total_volume_w"] == r["total_volume_g"]


def test_volume_rank_and_close_change_match_pandas(spark, sf001):
    base = _ohlcv_pandas(spark, sf001)
    ranks = jobs.daily_volume_rank(spark, sf001).toPandas()
    for day, grp in ranks.groupby("observed_at"):
        ordered = sorted(grp.itertuples(), key=lambda r: (r.volume is None, -(r.volume or 0), r.coin_id, r.vs_currency))
        assert [r.row_number for r in ordered] == list(range(1, len(ordered) + 1))
        for r in ordered:
            higher = sum(1 for o in ordered if o.volume is not None and r.volume is not None and o.volume > r.volume)
            if r.volume is not None:
                assert r.rank == higher + 1
    change = jobs.daily_close_change(spark, sf001).toPandas().sort_values(["coin_id", "vs_currency", "observed_at"])
    base = base.sort_values(["coin_id", "vs_currency", "observed_at"])
    for (_, _), grp in base.groupby(["coin_id", "vs_currency"]):
        closes = list(grp["close"])
        key = (grp["coin_id"].iloc[0], grp["vs_currency"].iloc[0])
        got = change[(change.coin_id == key[0]) & (change.vs_currency == key[1])]
        assert list(got["prev_close"])[1:] == closes[:-1]
        for i, avg in enumerate(got["avg_close_7"]):
            window = [float(c) for c in closes[max(0, i - 6): i + 1] if c is not None]
            assert abs(avg - sum(window) / len(window)) < 1e-9 * max(1.0, abs(avg))


def test_hourly_buckets_match_pandas(spark, sf001):
    ticks = S.stage_tickers(raw_records(spark, sf001)).toPandas()
    ticks["hour"] = ticks["observed_at"].dt.floor("h")
    got = jobs.ticker_hourly_buckets(spark, sf001).toPandas().set_index(["exchange_id", "symbol", "hour"])
    for key, grp in ticks.groupby(["exchange_id", "symbol", "hour"]):
        row = got.loc[key]
        assert row["ticks"] == len(grp)
        assert row["ticks_without_bid"] == grp["bid"].isna().sum()
        last = grp.sort_values(["observed_at", "extracted_at", "loaded_at", "raw_record_id"]).iloc[-1]
        expected_last = last["last_price"] if last["last_price"] is not None else last["close_price"]
        assert row["last_price"] == expected_last
        mids = [(b + a) / 2 for b, a in zip(grp["bid"], grp["ask"]) if b is not None and a is not None]
        if mids:
            mean = sum(mids) / len(mids)
            assert abs(row["avg_mid"] - mean) <= Decimal("0.000000005")


def test_top_k_and_sketches(spark, sf001):
    books = M.mart_order_books(raw_records(spark, sf001)).where("spread is not null").toPandas()
    books = books.sort_values(["spread", "observed_at", "exchange_id", "symbol"],
                              ascending=[False, False, True, True]).head(1000)
    top = jobs.widest_spreads_top_k(spark, sf001).orderBy("rank").toPandas()
    assert list(top["exchange_id"]) == list(books["exchange_id"])
    assert [Decimal(s) for s in top["spread"]] == list(books["spread"])
    assert not top["truncated"].any() if len(books) <= 1000 else top["truncated"].all()
    assert all("e" not in s.lower() and not (("." in s) and s.endswith("0")) for s in top["spread"])

    raw = raw_records(spark, sf001).toPandas()
    raw["d"] = raw["extracted_at"].dt.date
    exact = raw.dropna(subset=["source_record_id"]).groupby(["source", "entity", "d"])["source_record_id"].nunique()
    est = jobs.approx_distinct_instruments(spark, sf001).toPandas().set_index(["source", "entity", "extracted_date"])
    for key, n in exact.items():
        k = est.loc[key]["keys"]
        assert k == n if n < 100 else abs(k - n) <= 0.05 * n

    spreads = S.stage_tickers(raw_records(spark, sf001)).toPandas().dropna(subset=["bid", "ask"])
    spreads["spread"] = [float(a - b) for a, b in zip(spreads["ask"], spreads["bid"])]
    q = jobs.ticker_spread_quantiles(spark, sf001).toPandas().set_index(["exchange_id", "symbol"])
    for key, grp in spreads.groupby(["exchange_id", "symbol"]):
        values = sorted(grp["spread"])
        n = len(values)
        for col, frac in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = q.loc[key][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - frac * n) for r in ranks) <= 0.01 * n + 1


def test_data_check_report_covers_every_declared_check(spark, sf001):
    report = jobs.run_data_checks(spark, sf001).collect()
    pairs = {(r["model"], r["check"]) for r in report}
    assert ("stage_coins", "not_null:coin_id") in pairs
    assert ("mart_ohlcv_daily", "unique_grain:coin_id,vs_currency,observed_at") in pairs
    failures = {(r["model"], r["check"]): r["failures"] for r in report}
    assert failures[("stage_daily_prices", "unique_grain:symbol,trading_date")] > 0
    assert failures[("mart_provider_mappings", "unique_grain:provider_source,provider_asset_id")] > 0
    assert len(pairs) == len(report)
