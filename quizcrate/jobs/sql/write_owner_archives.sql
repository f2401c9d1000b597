SELECT user_id, archive, file_name, n_bytes, sha256
FROM exported_owners JOIN (
    SELECT user_id, 'images/' || asset_name AS file_name, n_bytes, sha256 FROM resolve_assets
    UNION ALL SELECT user_id, 'items.json', json_bytes, NULL FROM bundle_size_forecast
    UNION ALL SELECT user_id, 'metadata.json', NULL, NULL FROM owner_profiles
) USING (user_id)
