-- Rows breaking the declared expressions; a null expression passes.
SELECT 'price_non_negative' AS "check", raw_record_id FROM ({stage_coin_markets}) m WHERE current_price_usd < 0
UNION ALL
SELECT 'midnight_aligned' AS "check", raw_record_id FROM ({ohlc_daily_rollup}) r
WHERE observed_at <> timezone('UTC', date_trunc('day', timezone('UTC', observed_at)))
