-- Daily price, market cap and volume points per coin, newest capture winning.
SELECT * FROM (
  SELECT nullif(json_extract_string(payload, '$.coin_id'), '') AS coin_id,
         nullif(json_extract_string(payload, '$.vs_currency'), '') AS vs_currency,
         CASE WHEN regexp_full_match(json_extract_string(payload, '$.days'), '\s*[+-]?\d+\s*')
              THEN TRY_CAST(json_extract_string(payload, '$.days') AS INTEGER) END AS days,
         nullif(json_extract_string(payload, '$.interval'), '') AS "interval",
         CASE WHEN regexp_full_match(json_extract_string(payload, '$.timestamp_ms'), '\s*[+-]?\d+\s*')
              THEN TRY_CAST(json_extract_string(payload, '$.timestamp_ms') AS BIGINT) END AS timestamp_ms,
         TRY_CAST(nullif(json_extract_string(payload, '$.price'), '') AS DECIMAL(36,18)) AS price,
         TRY_CAST(nullif(json_extract_string(payload, '$.market_cap'), '') AS DECIMAL(38,8)) AS market_cap,
         TRY_CAST(nullif(json_extract_string(payload, '$.total_volume'), '') AS DECIMAL(38,8)) AS total_volume,
         observed_at, id AS raw_record_id, source_record_id, extracted_at, loaded_at, batch_id, payload AS raw_payload
  FROM raw_records WHERE source = 'coingecko' AND entity = 'coins_market_chart' AND is_valid
)
QUALIFY row_number() OVER (PARTITION BY coin_id, vs_currency, "interval", observed_at ORDER BY extracted_at DESC, loaded_at DESC, raw_record_id DESC) = 1
