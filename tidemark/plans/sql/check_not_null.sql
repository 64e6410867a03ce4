-- Ticker staging rows with a null in a required column, one row per (row, column).
SELECT raw_record_id, col AS "column" FROM (
  SELECT raw_record_id, unnest([
    CASE WHEN exchange_id IS NULL THEN 'exchange_id' END, CASE WHEN symbol IS NULL THEN 'symbol' END,
    CASE WHEN observed_at IS NULL THEN 'observed_at' END, CASE WHEN raw_record_id IS NULL THEN 'raw_record_id' END,
    CASE WHEN extracted_at IS NULL THEN 'extracted_at' END]) AS col
  FROM ({stage_tickers}) s
) WHERE col IS NOT NULL
