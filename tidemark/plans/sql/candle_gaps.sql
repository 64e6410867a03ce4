-- Pairs of neighbouring 4-hour closes with the number of due times strictly between them.
SELECT coin_id, vs_currency, gap_start, gap_end, count(*) AS missing
FROM (
  SELECT *, unnest(generate_series(date_trunc('day', gap_start), gap_end, INTERVAL 4 HOUR)) AS due
  FROM (
    SELECT coin_id, vs_currency, observed_at AS gap_start,
           lead(observed_at) OVER (PARTITION BY coin_id, vs_currency ORDER BY observed_at) AS gap_end
    FROM ({stage_coin_ohlc}) c
    WHERE days = 30 AND "interval" = '4h' AND observed_at IS NOT NULL
  )
)
WHERE due > gap_start AND due < gap_end
GROUP BY ALL
