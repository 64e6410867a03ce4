-- Asset platform mart: id, name, when the current version was first seen.
SELECT asset_platform_id AS id, asset_platform_name AS name, extracted_at AS last_seen_at, raw_record_id
FROM ({stage_asset_platforms}) s
