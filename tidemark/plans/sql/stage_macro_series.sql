-- Long-form macro observations, newest import per series and date text.
SELECT series_id, TRY_CAST(date_text AS DATE) AS observation_date,
       TRY_CAST(nullif(json_extract_string(raw_payload, '$."' || series_id || '"'), '') AS DECIMAL(36,18)) AS value,
       raw_record_id, source_record_id, extracted_at, loaded_at, batch_id, raw_payload
FROM (
  SELECT nullif(json_extract_string(payload, '$._meta.identity.series_id'), '') AS series_id,
         nullif(json_extract_string(payload, '$.observation_date'), '') AS date_text,
         id AS raw_record_id, source_record_id, extracted_at, loaded_at, batch_id, payload AS raw_payload
  FROM raw_records WHERE source = 'csv_import' AND entity = 'fred_series' AND is_valid
)
QUALIFY row_number() OVER (PARTITION BY series_id, date_text ORDER BY extracted_at DESC, loaded_at DESC, raw_record_id DESC) = 1
