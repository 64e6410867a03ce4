-- Day-over-day close change and a seven-row moving average per coin.
SELECT coin_id, vs_currency, observed_at, close,
       lag(close) OVER w AS prev_close, lead(close) OVER w AS next_close,
       CAST(close - lag(close) OVER w AS DECIMAL(36,18)) AS change,
       avg(CAST(close AS DOUBLE)) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_close_7
FROM ({ohlcv_daily}) o
WINDOW w AS (PARTITION BY coin_id, vs_currency ORDER BY observed_at)
