-- The 1,000 widest order book spreads with a truncation flag; spread and time as text.
SELECT CAST(rk AS INTEGER) AS "rank", exchange_id, symbol,
       strftime(timezone('UTC', observed_at), '%Y-%m-%dT%H:%M:%S.%f+00:00') AS observed_at,
       regexp_replace(regexp_replace(CAST(spread AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', '') AS spread,
       total > 1000 AS truncated
FROM (
  SELECT exchange_id, symbol, observed_at, spread, count(*) OVER () AS total,
         row_number() OVER (ORDER BY spread DESC, observed_at DESC, exchange_id, symbol) AS rk
  FROM ({mart_order_books}) b WHERE spread IS NOT NULL
) WHERE rk <= 1000
