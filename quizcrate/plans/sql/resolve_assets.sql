SELECT user_id, asset_name, octet_length(content) AS n_bytes, sha256(content) AS sha256
FROM distinct_owner_assets JOIN asset USING (asset_name)
WHERE content IS NOT NULL
