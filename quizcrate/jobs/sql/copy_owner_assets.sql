SELECT user_id, asset_name, folder || '/images/' || asset_name AS path, n_bytes, sha256
FROM exported_owners JOIN resolve_assets USING (user_id)
