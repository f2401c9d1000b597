SELECT user_id, asset_name, n_links, content IS NOT NULL AS stored, octet_length(content) AS n_bytes
FROM (SELECT user_id, asset_name, count(*) AS n_links FROM explode_asset_refs GROUP BY ALL)
LEFT JOIN asset USING (asset_name)
