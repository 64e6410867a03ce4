-- Monthly summary of daily OHLCV per coin and currency (at least one trading day).
SELECT coin_id, vs_currency, CAST(date_trunc('month', timezone('UTC', observed_at)) AS DATE) AS month,
       count(*) AS days, count(DISTINCT batch_id) AS distinct_batches, max(high) AS high, min(low) AS low,
       avg(CAST(close AS DOUBLE)) AS avg_close, CAST(sum(volume) AS DECIMAL(38,8)) AS total_volume
FROM ({ohlcv_daily}) o GROUP BY ALL HAVING count(*) >= 1
