SELECT internal_asset_platform_id, asset_platform_name FROM curated_platforms
