-- Candles per coin, currency and close time, newest capture winning whatever its interval.
SELECT * FROM (
  SELECT nullif(json_extract_string(payload, '$.coin_id'), '') AS coin_id,
         nullif(json_extract_string(payload, '$.vs_currency'), '') AS vs_currency,
         CASE WHEN regexp_full_match(json_extract_string(payload, '$.days'), '\s*[+-]?\d+\s*')
              THEN TRY_CAST(json_extract_string(payload, '$.days') AS INTEGER) END AS days,
         coalesce(nullif(json_extract_string(payload, '$.interval'), ''), 'provider_default') AS "interval",
         CASE WHEN regexp_full_match(json_extract_string(payload, '$.timestamp_ms'), '\s*[+-]?\d+\s*')
              THEN TRY_CAST(json_extract_string(payload, '$.timestamp_ms') AS BIGINT) END AS timestamp_ms,
         TRY_CAST(nullif(json_extract_string(payload, '$.open'), '') AS DECIMAL(36,18)) AS open,
         TRY_CAST(nullif(json_extract_string(payload, '$.high'), '') AS DECIMAL(36,18)) AS high,
         TRY_CAST(nullif(json_extract_string(payload, '$.low'), '') AS DECIMAL(36,18)) AS low,
         TRY_CAST(nullif(json_extract_string(payload, '$.close'), '') AS DECIMAL(36,18)) AS close,
         observed_at, id AS raw_record_id, source_record_id, extracted_at, loaded_at, batch_id, payload AS raw_payload
  FROM raw_records WHERE source = 'coingecko' AND entity = 'coins_ohlc' AND is_valid
)
QUALIFY row_number() OVER (PARTITION BY coin_id, vs_currency, observed_at ORDER BY extracted_at DESC, loaded_at DESC, raw_record_id DESC) = 1
