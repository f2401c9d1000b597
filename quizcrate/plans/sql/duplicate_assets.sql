SELECT asset_name, min(asset_name) OVER copies AS canonical_name, count(*) OVER copies AS n_copies,
       octet_length(content) AS n_bytes
FROM asset
WHERE octet_length(content) > 0
WINDOW copies AS (PARTITION BY content)
QUALIFY n_copies > 1
