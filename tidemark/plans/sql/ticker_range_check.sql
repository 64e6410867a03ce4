-- The reported 24-hour range of each ticker beside the prices captured in those 24 hours.
SELECT exchange_id, symbol, observed_at, count(*) OVER w AS ticks, max(price) OVER w AS high, min(price) OVER w AS low,
       CAST(CAST(sum(price) OVER w AS VARCHAR) AS DOUBLE) / count(price) OVER w AS avg_price, high_price AS reported_high, low_price AS reported_low,
       coalesce(max(price) OVER w > high_price, false) OR coalesce(min(price) OVER w < low_price, false) AS outside
FROM (SELECT *, coalesce(last_price, close_price) AS price FROM ({stage_tickers}) t WHERE observed_at IS NOT NULL)
WINDOW w AS (PARTITION BY exchange_id, symbol ORDER BY observed_at
             RANGE BETWEEN INTERVAL 86399999999 MICROSECONDS PRECEDING AND CURRENT ROW)
