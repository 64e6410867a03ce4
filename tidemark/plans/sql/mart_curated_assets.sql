SELECT internal_asset_id, asset_name, asset_symbol, asset_type FROM curated_assets
