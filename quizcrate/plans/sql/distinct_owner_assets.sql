SELECT DISTINCT user_id, asset_name FROM explode_asset_refs
