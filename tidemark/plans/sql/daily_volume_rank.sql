-- Coins ranked by daily volume within each day, null volumes last.
SELECT coin_id, vs_currency, observed_at, volume,
       CAST(rank() OVER (PARTITION BY observed_at ORDER BY volume DESC NULLS LAST) AS INTEGER) AS "rank",
       CAST(dense_rank() OVER (PARTITION BY observed_at ORDER BY volume DESC NULLS LAST) AS INTEGER) AS "dense_rank",
       CAST(row_number() OVER (PARTITION BY observed_at ORDER BY volume DESC NULLS LAST, coin_id, vs_currency)
            AS INTEGER) AS "row_number"
FROM ({ohlcv_daily}) o
