SELECT p.id AS pool_id, list(t.normalizedName ORDER BY t.normalizedName NULLS LAST) AS tags, count(*) AS n_tags
FROM pool p JOIN item_tag t ON t.poolId = p.id
GROUP BY pool_id
