-- Daily candles joined with the daily metric stamped at the same midnight.
SELECT c.coin_id, c.vs_currency, c.observed_at, c.open, c.high, c.low, c.close,
       m.total_volume AS volume, m.market_cap, m.price,
       c.raw_record_id, c.source_record_id, c.extracted_at, c.loaded_at, c.batch_id, c.raw_payload
FROM ({ohlc_daily_rollup}) c
JOIN ({stage_market_chart}) m ON m.coin_id = c.coin_id AND m.vs_currency = c.vs_currency AND m.observed_at = c.observed_at
