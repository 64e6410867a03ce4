-- Daily candle values outside their accepted lists.
SELECT 'days' AS "column", CAST(days AS VARCHAR) AS value, count(*) AS "rows"
FROM ({ohlc_daily_rollup}) a WHERE days IS NOT NULL AND days NOT IN (30) GROUP BY ALL
UNION ALL
SELECT 'interval' AS "column", "interval" AS value, count(*) AS "rows"
FROM ({ohlc_daily_rollup}) b WHERE "interval" IS NOT NULL AND "interval" NOT IN ('daily') GROUP BY ALL
