SELECT user_id, archive AS path, count(*) OVER (PARTITION BY lower(archive)) AS n_colliding
FROM exported_owners
QUALIFY n_colliding > 1
UNION ALL
SELECT user_id, 'images/' || asset_name, count(*) OVER (PARTITION BY user_id, lower(asset_name)) AS n_colliding
FROM resolve_assets SEMI JOIN exported_owners USING (user_id)
QUALIFY n_colliding > 1
