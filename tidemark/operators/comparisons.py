"""Prices set beside each other: between sources, against what an exchange reports, and between coins."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = dt.timedelta(days=1)
CANDLE = dt.timedelta(hours=4)


def _micros(span: dt.timedelta) -> int:
    return span // dt.timedelta(microseconds=1)


def _slice(time: Column, span: dt.timedelta) -> Column:
    """Number of the stretch of length ``span`` that a time falls in."""
    return F.floor(F.unix_micros(time) / F.lit(_micros(span)))


def _plus(a: Column, b: Column) -> Column:
    return F.coalesce(F.try_add(a, b), a, b)


# Functions whose results over two sets of rows can be merged into the result over both.
MERGED = {F.count: _plus, F.sum: _plus, F.try_sum: _plus, F.max: F.greatest, F.min: F.least}


def over_span(rows: DataFrame, keys: list[str], time: str, span: dt.timedelta,
              **aggregates: tuple[Callable[[Column], Column], Column]) -> DataFrame:
    """``rows`` with aggregates over the rows of equal ``keys`` from less than ``span`` before each row up to its own time.

    An aggregate is a function of ``MERGED`` and the value that it takes. ``time`` must not be null.

    A window over a whole key would put a busy market into one task. Here time is cut into slices of length ``span``, and
    each slice is given the rows of the slice before too, which is as far back as its own rows can look. So each row moves
    twice, whatever the length of the history. A frame that slides would visit every row once for each row that sees it.
    Instead, what a row sees is merged from two frames that only grow: its own slice up to its time, and the slice before
    from its end backwards.
    """
    own = _slice(F.col(time), span)
    dealt = rows.select("*", F.explode(F.array(own, own + 1)).alias("_slice"), own.alias("_own"))
    is_own = F.col("_slice") == F.col("_own")
    # The last time at which a row is seen, for rows of the slice before; in micros, as the frames need whole numbers.
    micros = F.unix_micros(time) + F.when(is_own, 0).otherwise(_micros(span))
    slices = Window.partitionBy(*keys, "_slice")
    until_now = slices.orderBy(micros).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    still_seen = slices.orderBy(-micros).rangeBetween(Window.unboundedPreceding, -1)
    seen = dealt.select("*", *[
        MERGED[function](function(F.when(is_own, value)).over(until_now), function(F.when(~is_own, value)).over(still_seen))
        .alias(name) for name, (function, value) in aggregates.items()])
    return seen.where(is_own).drop("_slice", "_own")


def last_or_close() -> Column:
    return F.coalesce("last_price", "close_price")


def ticker_range_check(tickers: DataFrame) -> DataFrame:
    """The 24-hour range that each ticker reports beside the prices captured in those 24 hours.

    ``outside`` tells that a captured price lies beyond the reported range.
    """
    price = F.col("_price")
    seen = over_span(
        tickers.where("observed_at IS NOT NULL").select(
            "exchange_id", "symbol", "observed_at", last_or_close().alias("_price"), F.col("high_price").alias("reported_high"),
            F.col("low_price").alias("reported_low")),
        ["exchange_id", "symbol"], "observed_at", DAY, ticks=(F.count, F.lit(1)), high=(F.max, price), low=(F.min, price),
        exact=(F.try_sum, price), total=(F.sum, price.cast("double")), priced=(F.count, price))
    # Decimals add up exactly, so the mean does not depend on the order; sums too large for them are doubles.
    largest = F.greatest(F.abs("high"), F.abs("low")).cast("double")
    total = F.when(largest * F.col("priced") < 1e19, F.col("exact").cast("double")).otherwise(F.col("total"))
    seen = seen.withColumn("avg_price", F.try_divide(total, F.col("priced")))
    outside = F.coalesce(F.col("high") > F.col("reported_high"), F.lit(False)) | F.coalesce(
        F.col("low") < F.col("reported_low"), F.lit(False))
    return seen.select("exchange_id", "symbol", "observed_at", "ticks", "high", "low", "avg_price", "reported_high",
                       "reported_low", outside.alias("outside"))


def _currency(c: str) -> Column:
    """A quote currency for comparing; a dollar token counts as the dollar."""
    upper = F.upper(c)
    return F.when(upper == "USDT", "USD").otherwise(upper)


def candle_price_check(candles: DataFrame, tickers: DataFrame, mappings: DataFrame) -> DataFrame:
    """Each candle's close beside the last price of every market of its asset in the four hours up to the close.

    Curated mappings say which coin is which exchange asset. Tickers are dealt by four-hour slices of time, each into its
    own slice and the next one, so candles and tickers meet on a key of bounded size and not over all history.
    """
    def ids(provider: str, name: str) -> DataFrame:
        return mappings.where(F.col("provider_source") == provider).select(
            "internal_asset_id", F.col("provider_asset_id").alias(name))

    same_asset = ids("coingecko", "coin_id").join(ids("ccxt", "base_asset"), "internal_asset_id").select(
        "coin_id", "base_asset").distinct()
    closes = candles.where("days = 30 AND interval = '4h' AND observed_at IS NOT NULL AND close IS NOT NULL").select(
        "coin_id", "vs_currency", "observed_at", "close", _currency("vs_currency").alias("_quote"),
        _slice(F.col("observed_at"), CANDLE).alias("_slice")).join(same_asset, "coin_id")
    slice_ = _slice(F.col("observed_at"), CANDLE)
    prices = tickers.where(F.col("observed_at").isNotNull() & last_or_close().isNotNull()).select(
        "exchange_id", "symbol", "base_asset", _currency("quote_asset").alias("_quote"), last_or_close().alias("price"),
        F.col("observed_at").alias("priced_at"), F.explode(F.array(slice_, slice_ + 1)).alias("_slice"))
    age = F.unix_micros("observed_at") - F.unix_micros("priced_at")
    matches = closes.join(prices, ["base_asset", "_quote", "_slice"]).where((age >= 0) & (age < _micros(CANDLE)))
    last = matches.groupBy("coin_id", "vs_currency", "observed_at", "exchange_id", "symbol", "close").agg(
        F.max_by(F.struct("price", "priced_at"), "priced_at").alias("_last"))
    ratio = F.when(F.col("close") != 0, F.col("_last.price").cast("double") / F.col("close").cast("double"))
    return last.select("coin_id", "vs_currency", "observed_at", "exchange_id", "symbol", "close", "_last.price",
                       "_last.priced_at", ratio.alias("ratio"))


# Coins are dealt into so many blocks, and each pair of blocks is one group of the correlation.
COIN_BLOCKS = 32


def _correlated(min_days: int) -> Callable[[pa.Table], pa.Table]:
    """The pairs of one group: coins of its first block with those of its second, or of its one block among each other."""
    def pairs(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("coin_id").combine_chunks()
        history = pa.concat_arrays(rows["moves"].chunks)
        days, day = np.unique(history.flatten().field("day").cast(pa.int32()).to_numpy(), return_inverse=True)
        coin = np.repeat(np.arange(rows.num_rows), history.value_lengths().to_numpy())
        have, move = np.zeros((rows.num_rows, days.size), bool), np.zeros((rows.num_rows, days.size))
        have[coin, day], move[coin, day] = True, history.flatten().field("move").to_numpy()
        block, one_block = rows["block"].to_numpy(), rows["first"][0] == rows["second"][0]
        found = [(np.empty(0, int), np.empty(0, int), np.empty(0, int), np.empty(0), np.empty(0, bool))]
        for a in range(rows.num_rows - 1):
            b = np.arange(a + 1, rows.num_rows)
            b = b if one_block else b[block[b] != block[a]]
            common = have[b] & have[a]
            n = common.sum(axis=1)
            b, common, n = (x[n >= min_days] for x in (b, common, n))
            of_a, of_b = np.where(common, move[a], 0), np.where(common, move[b], 0)
            of_a = np.where(common, of_a - (of_a.sum(axis=1) / n)[:, None], 0)
            of_b = np.where(common, of_b - (of_b.sum(axis=1) / n)[:, None], 0)
            moved = np.minimum(np.ptp(of_a, axis=1), np.ptp(of_b, axis=1)) > 1e-9
            scale = np.sqrt((of_a ** 2).sum(axis=1)) * np.sqrt((of_b ** 2).sum(axis=1))
            r = np.divide((of_a * of_b).sum(axis=1), scale, out=np.zeros(b.size), where=moved)
            found.append((np.full(b.size, a), b, n, np.clip(r, -1, 1), ~moved))
        a, b, n, r, unmoved = (np.concatenate(x) for x in zip(*found))
        return pa.table({"vs_currency": rows["vs_currency"].take(pa.array(a)), "coin_a": rows["coin_id"].take(pa.array(a)),
                         "coin_b": rows["coin_id"].take(pa.array(b)), "days": pa.array(n, pa.int64()),
                         "correlation": pa.array(r, mask=unmoved)})

    return pairs


def coin_move_correlation(daily: DataFrame, min_days: int = 2) -> DataFrame:
    """How far the daily price moves of two coins go together, for every pair with ``min_days`` common days.

    A move is the change of the close from the calendar day before; days without one before them have none.

    The histories of coins are moved, not their pairs: each goes to ``COIN_BLOCKS`` groups, however many coins there are,
    and every pair meets in one of them.
    """
    closes = daily.where("coin_id IS NOT NULL AND vs_currency IS NOT NULL AND observed_at IS NOT NULL AND close > 0").select(
        "vs_currency", "coin_id", F.to_date("observed_at").alias("day"), F.col("close").cast("double").alias("close"))
    before = Window.partitionBy("vs_currency", "coin_id").orderBy("day")
    moves = closes.withColumn("move", F.when(
        F.date_diff("day", F.lag("day").over(before)) == 1, F.col("close") / F.lag("close").over(before) - 1)).where(
        "move IS NOT NULL")
    coins = moves.groupBy("vs_currency", "coin_id").agg(F.collect_list(F.struct("day", "move")).alias("moves"))
    block = F.pmod(F.xxhash64("coin_id"), F.lit(COIN_BLOCKS)).cast("int")
    dealt = coins.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(COIN_BLOCKS - 1)))).select(
        "*", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"))
    return dealt.drop("other").groupBy("vs_currency", "first", "second").applyInArrow(
        _correlated(min_days), "vs_currency string, coin_a string, coin_b string, days bigint, correlation double")
