-- Correlation of the daily moves of each pair of coins over their common days.
WITH closes AS (
  SELECT coin_id, vs_currency, observed_at, CAST(close AS DOUBLE) AS close FROM ({ohlc_daily_rollup}) d
  WHERE coin_id IS NOT NULL AND vs_currency IS NOT NULL AND observed_at IS NOT NULL AND close > 0
), moves AS (
  SELECT n.coin_id, n.vs_currency, n.observed_at, n.close / p.close - 1 AS move
  FROM closes n JOIN closes p ON p.coin_id = n.coin_id AND p.vs_currency = n.vs_currency
    AND p.observed_at = n.observed_at - INTERVAL 1 DAY
)
SELECT a.vs_currency, a.coin_id AS coin_a, b.coin_id AS coin_b, count(*) AS days,
       CASE WHEN max(a.move) - min(a.move) > 1e-9 AND max(b.move) - min(b.move) > 1e-9 THEN corr(a.move, b.move) END AS correlation
FROM moves a JOIN moves b ON a.vs_currency = b.vs_currency AND a.observed_at = b.observed_at AND a.coin_id < b.coin_id
GROUP BY ALL HAVING count(*) >= 2
