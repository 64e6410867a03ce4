-- DeFi market snapshots, one per capture, string figures cast to decimals.
SELECT source_record_id, extracted_at,
       TRY_CAST(d AS DECIMAL(38,8)) AS defi_market_cap,
       TRY_CAST(e AS DECIMAL(38,8)) AS eth_market_cap,
       TRY_CAST(r AS DECIMAL(36,18)) AS defi_to_eth_ratio,
       loaded_at, raw_record_id, batch_id, raw_payload
FROM (
  SELECT source_record_id, extracted_at, loaded_at, batch_id, id AS raw_record_id, payload AS raw_payload,
         nullif(json_extract_string(payload, '$.defi_market_cap'), '') AS d,
         nullif(json_extract_string(payload, '$.eth_market_cap'), '') AS e,
         nullif(json_extract_string(payload, '$.defi_to_eth_ratio'), '') AS r
  FROM raw_records WHERE source = 'coingecko' AND entity = 'global_defi' AND is_valid
)
QUALIFY row_number() OVER (PARTITION BY source_record_id, extracted_at ORDER BY loaded_at DESC, raw_record_id DESC) = 1
