SELECT line_no, internal_asset_id, provider_source, provider_asset_id FROM asset_mappings
