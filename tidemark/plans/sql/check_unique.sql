-- Provider asset ids that occur more than once in the mapping mart.
SELECT provider_asset_id AS value, count(*) AS occurrences
FROM asset_mappings WHERE provider_asset_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
