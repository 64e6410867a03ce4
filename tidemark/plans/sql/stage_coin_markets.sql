-- Market snapshots per coin and observation time, newest capture winning.
SELECT * FROM (
  SELECT nullif(json_extract_string(payload, '$.id'), '') AS coin_id,
         nullif(json_extract_string(payload, '$.symbol'), '') AS coin_symbol,
         nullif(json_extract_string(payload, '$.name'), '') AS coin_name,
         TRY_CAST(nullif(json_extract_string(payload, '$.current_price'), '') AS DECIMAL(36,18)) AS current_price_usd,
         TRY_CAST(nullif(json_extract_string(payload, '$.market_cap'), '') AS DECIMAL(38,8)) AS market_cap_usd,
         CASE WHEN regexp_full_match(json_extract_string(payload, '$.market_cap_rank'), '\s*[+-]?\d+\s*')
              THEN TRY_CAST(json_extract_string(payload, '$.market_cap_rank') AS INTEGER) END AS market_cap_rank,
         TRY_CAST(nullif(json_extract_string(payload, '$.total_volume'), '') AS DECIMAL(38,8)) AS total_volume_usd,
         TRY_CAST(nullif(json_extract_string(payload, '$.price_change_percentage_24h'), '') AS DECIMAL(36,18)) AS price_change_percentage_24h,
         TRY_CAST(nullif(json_extract_string(payload, '$.circulating_supply'), '') AS DECIMAL(38,8)) AS circulating_supply,
         TRY_CAST(nullif(json_extract_string(payload, '$.total_supply'), '') AS DECIMAL(38,8)) AS total_supply,
         observed_at, id AS raw_record_id, source_record_id, extracted_at, loaded_at, batch_id, payload AS raw_payload
  FROM raw_records WHERE source = 'coingecko' AND entity = 'coins_markets' AND is_valid
)
QUALIFY row_number() OVER (PARTITION BY coin_id, observed_at ORDER BY extracted_at DESC, loaded_at DESC, raw_record_id DESC) = 1
