-- Exchange tickers per market and observation time, newest capture winning.
SELECT * FROM (
  SELECT nullif(json_extract_string(payload, '$.exchange_id'), '') AS exchange_id,
         nullif(json_extract_string(payload, '$.symbol'), '') AS symbol,
         nullif(json_extract_string(payload, '$.base_asset'), '') AS base_asset,
         nullif(json_extract_string(payload, '$.quote_asset'), '') AS quote_asset,
         CASE WHEN regexp_full_match(json_extract_string(payload, '$.timestamp'), '\s*[+-]?\d+\s*')
              THEN TRY_CAST(json_extract_string(payload, '$.timestamp') AS BIGINT) END AS timestamp_ms,
         CASE WHEN regexp_full_match(json_extract_string(payload, '$.datetime'),
                   '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?')
              THEN TRY_CAST(json_extract_string(payload, '$.datetime') AS TIMESTAMPTZ) END AS provider_datetime,
         TRY_CAST(nullif(json_extract_string(payload, '$.bid'), '') AS DECIMAL(36,18)) AS bid,
         TRY_CAST(nullif(json_extract_string(payload, '$.ask'), '') AS DECIMAL(36,18)) AS ask,
         TRY_CAST(nullif(json_extract_string(payload, '$.last'), '') AS DECIMAL(36,18)) AS last_price,
         TRY_CAST(nullif(json_extract_string(payload, '$.open'), '') AS DECIMAL(36,18)) AS open_price,
         TRY_CAST(nullif(json_extract_string(payload, '$.high'), '') AS DECIMAL(36,18)) AS high_price,
         TRY_CAST(nullif(json_extract_string(payload, '$.low'), '') AS DECIMAL(36,18)) AS low_price,
         TRY_CAST(nullif(json_extract_string(payload, '$.close'), '') AS DECIMAL(36,18)) AS close_price,
         TRY_CAST(nullif(json_extract_string(payload, '$.base_volume'), '') AS DECIMAL(38,8)) AS base_volume,
         TRY_CAST(nullif(json_extract_string(payload, '$.quote_volume'), '') AS DECIMAL(38,8)) AS quote_volume,
         TRY_CAST(nullif(json_extract_string(payload, '$.vwap'), '') AS DECIMAL(36,18)) AS vwap,
         TRY_CAST(nullif(json_extract_string(payload, '$.percentage'), '') AS DECIMAL(36,18)) AS percentage,
         observed_at, id AS raw_record_id, source_record_id, extracted_at, loaded_at, batch_id, payload AS raw_payload
  FROM raw_records WHERE source = 'ccxt' AND entity = 'ticker' AND is_valid
)
QUALIFY row_number() OVER (PARTITION BY exchange_id, symbol, observed_at ORDER BY extracted_at DESC, loaded_at DESC, raw_record_id DESC) = 1
