-- Distinct trimmed asset ids mapped under the coingecko provider, in first-seen order.
SELECT provider_asset_id, first_line_no,
       CAST(row_number() OVER (ORDER BY first_line_no, provider_asset_id) AS INTEGER) AS ordinal
FROM (
  SELECT trim(provider_asset_id, ' ' || chr(9) || chr(10) || chr(13)) AS provider_asset_id, min(line_no) AS first_line_no
  FROM asset_mappings WHERE provider_source = 'coingecko' AND trim(provider_asset_id, ' ' || chr(9) || chr(10) || chr(13)) <> '' GROUP BY 1
)
