"""The daily rollup and the daily OHLCV join on a hand-worked case."""

from decimal import Decimal

from builders import candle, metric, raw_df, t
from tidemark.plans import marts as M
from tidemark.plans import staging as S


def _case(spark):
    rows = [
        candle("coin", t(2026, 1, 1, 0), 10, 12, 9, 11),                    # opens Jan 1
        candle("coin", t(2026, 1, 1, 4), 11, 99, 10, 14, capture=1),        # superseded
        candle("coin", t(2026, 1, 1, 4), 11, 15, 10, 13, capture=2),        # correction
        candle("coin", t(2026, 1, 1, 8), 13, 20, 1, 16, capture=1),         # hidden by the next row
        candle("coin", t(2026, 1, 1, 8), 13, 20, 1, 16, capture=2, interval="daily"),  # wins dedup, filtered out
        candle("coin", t(2026, 1, 2, 0), 16, 17, 15, 17),                   # partial day
        metric("coin", t(2026, 1, 1), 1.5, 100, 7),
        metric("coin", t(2026, 1, 2, 3, 15), 1.6, 110, 8),
    ]
    return raw_df(spark, rows)


def test_daily_rollup_of_the_worked_case(spark):
    got = {r["observed_at"].day: r for r in M.daily_candles(_case(spark)).collect()}
    assert set(got) == {1, 2}
    d1, d2 = got[1], got[2]
    assert (d1["open"], d1["high"], d1["low"], d1["close"]) == tuple(Decimal(x) for x in (10, 15, 9, 13))
    assert (d2["open"], d2["high"], d2["low"], d2["close"]) == tuple(Decimal(x) for x in (16, 17, 15, 17))
    assert d1["days"] == 30 and d1["interval"] == "daily"
    assert d1["timestamp_ms"] == int(t(2026, 1, 1).timestamp() * 1000)


def test_newest_capture_wins_whatever_its_interval(spark):
    staged = {(r["observed_at"].day, r["observed_at"].hour): r for r in S.stage_coin_ohlc(_case(spark)).collect()}
    assert staged[(1, 8)]["interval"] == "daily"
    assert staged[(1, 4)]["high"] == Decimal(15)


def test_ohlcv_daily_keeps_only_days_with_a_midnight_metric(spark):
    got = M.ohlcv_daily(_case(spark)).collect()
    assert [r["observed_at"].day for r in got] == [1]
    assert got[0]["volume"] == Decimal(7) and got[0]["close"] == Decimal(13)


def test_order_book_spread_and_mid_are_exact_and_null_with_a_missing_side(spark):
    from builders import raw_row

    def book(bid, ask, minute):
        p = {"exchange_id": "x", "symbol": "A/B", "base_asset": "A", "quote_asset": "B", "limit": 20,
             "best_bid": bid, "best_ask": ask, "bids": [[bid, 1]] if bid else [], "asks": [[ask, 1]] if ask else [],
             "raw_response": {}}
        return raw_row("ccxt", "order_book", p, observed_at=t(2026, 1, 1, 0, minute), extracted_at=t(2026, 1, 1, 1))

    df = raw_df(spark, [book(0.1, 0.3, 1), book(None, 0.3, 2), book(0.5, 0.4, 3)])
    got = {r["observed_at"].minute: r for r in M.mart_order_books(df).collect()}
    assert got[1]["spread"] == Decimal("0.2") and got[1]["mid_price"] == Decimal("0.2")
    assert got[2]["spread"] is None and got[2]["mid_price"] is None
    assert got[3]["spread"] == Decimal("-0.1")
