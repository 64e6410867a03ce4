-- Order book snapshots per market and observation time, newest capture winning.
SELECT * FROM (
  SELECT nullif(json_extract_string(payload, '$.exchange_id'), '') AS exchange_id,
         nullif(json_extract_string(payload, '$.symbol'), '') AS symbol,
         nullif(json_extract_string(payload, '$.base_asset'), '') AS base_asset,
         nullif(json_extract_string(payload, '$.quote_asset'), '') AS quote_asset,
         CASE WHEN regexp_full_match(json_extract_string(payload, '$.limit'), '\s*[+-]?\d+\s*')
              THEN TRY_CAST(json_extract_string(payload, '$.limit') AS INTEGER) END AS order_book_limit,
         CASE WHEN regexp_full_match(json_extract_string(payload, '$.timestamp'), '\s*[+-]?\d+\s*')
              THEN TRY_CAST(json_extract_string(payload, '$.timestamp') AS BIGINT) END AS timestamp_ms,
         CASE WHEN regexp_full_match(json_extract_string(payload, '$.datetime'),
                   '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?')
              THEN TRY_CAST(json_extract_string(payload, '$.datetime') AS TIMESTAMPTZ) END AS provider_datetime,
         nullif(json_extract_string(payload, '$.nonce'), '') AS nonce,
         TRY_CAST(nullif(json_extract_string(payload, '$.best_bid'), '') AS DECIMAL(36,18)) AS best_bid,
         TRY_CAST(nullif(json_extract_string(payload, '$.best_ask'), '') AS DECIMAL(36,18)) AS best_ask,
         CASE WHEN json_type(payload, '$.bids') <> 'NULL' THEN json_extract(payload, '$.bids')::VARCHAR END AS bids,
         CASE WHEN json_type(payload, '$.asks') <> 'NULL' THEN json_extract(payload, '$.asks')::VARCHAR END AS asks,
         observed_at, id AS raw_record_id, source_record_id, extracted_at, loaded_at, batch_id, payload AS raw_payload
  FROM raw_records WHERE source = 'ccxt' AND entity = 'order_book' AND is_valid
)
QUALIFY row_number() OVER (PARTITION BY exchange_id, symbol, observed_at ORDER BY extracted_at DESC, loaded_at DESC, raw_record_id DESC) = 1
