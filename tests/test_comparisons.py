"""Prices beside each other: results against plain Python, and plans that grow with the input."""

import datetime as dt
import random
import statistics
from collections import Counter
from decimal import Decimal
from itertools import combinations

from tidemark.operators import comparisons

START = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
TICKERS = ("exchange_id string, symbol string, observed_at timestamp, last_price decimal(36,18), close_price decimal(36,18), "
           "high_price decimal(36,18), low_price decimal(36,18)")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_range_check_sees_just_the_last_day(spark):
    rng = random.Random(4)
    # Made-up prices; whole hours make ties and times exactly a day apart.
    rows = [(rng.choice(["x", None]), "s", START + dt.timedelta(hours=rng.randrange(100)),
             rng.choice([None, *map(Decimal, range(1, 50))]), None, Decimal(40), Decimal(10)) for _ in range(300)]
    found = comparisons.ticker_range_check(spark.createDataFrame(rows, TICKERS))
    want = []
    for exchange, _, time, *_ in rows:
        seen = [r[3] for r in rows if r[0] == exchange and time - dt.timedelta(days=1) < r[2] <= time]
        prices = [p for p in seen if p is not None]
        want.append((exchange, time, len(seen), max(prices, default=None), min(prices, default=None),
                     round(float(statistics.mean(prices)), 6) if prices else None,
                     bool(prices) and (max(prices) > 40 or min(prices) < 10)))
    got = [(r.exchange_id, r.observed_at.replace(tzinfo=dt.timezone.utc), r.ticks, r.high, r.low,
            None if r.avg_price is None else round(r.avg_price, 6), r.outside) for r in found.collect()]
    assert Counter(got) == Counter(want)


def test_range_check_has_no_sliding_frame(spark):
    # A frame that slides visits each ticker once for every ticker that sees it.
    plan = _plan(comparisons.ticker_range_check(spark.createDataFrame([], TICKERS)))
    frames = plan.count("specifiedwindowframe(")
    assert frames and plan.lower().count("specifiedwindowframe(rangeframe, unboundedpreceding$()") == frames


def test_coins_of_all_blocks_are_correlated(spark):
    rng = random.Random(5)
    # Made-up prices of more coins than there are blocks.
    closes = {f"coin-{i}": {day: rng.randrange(50, 150) for day in range(12) if rng.random() < 0.8} for i in range(40)}
    closes["still"] = dict.fromkeys(range(12), 7)
    rows = [(coin, "usd", START + dt.timedelta(days=day), Decimal(close)) for coin, days in closes.items() for day, close in days.items()]
    daily = spark.createDataFrame(rows, "coin_id string, vs_currency string, observed_at timestamp, close decimal(36,18)")
    moves = {coin: {day: close / days[day - 1] - 1 for day, close in days.items() if day - 1 in days} for coin, days in closes.items()}
    want = {}
    for a, b in combinations(sorted(moves), 2):
        common = sorted(moves[a].keys() & moves[b].keys())
        if len(common) >= 2:
            x, y = ([moves[c][day] for day in common] for c in (a, b))
            want[a, b] = len(common), None if "still" in (a, b) else round(statistics.correlation(x, y), 8)
    found = comparisons.coin_move_correlation(daily)
    got = {(r.coin_a, r.coin_b): (r.days, None if r.correlation is None else round(r.correlation, 8)) for r in found.collect()}
    assert got == want


def test_pairs_of_coins_are_not_shuffled(spark):
    daily = spark.createDataFrame([], "coin_id string, vs_currency string, observed_at timestamp, close decimal(36,18)")
    plan = _plan(comparisons.coin_move_correlation(daily))
    assert "Join" not in plan and "Exchange" not in plan.split("FlatMapGroupsInArrow")[0]
