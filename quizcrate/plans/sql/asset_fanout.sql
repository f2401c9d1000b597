SELECT asset_name, count(*) AS n_owners, n_bytes, count(*) * n_bytes AS copied_bytes
FROM resolve_assets SEMI JOIN exported_owners USING (user_id)
GROUP BY asset_name, n_bytes
