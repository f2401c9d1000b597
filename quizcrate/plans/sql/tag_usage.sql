SELECT t.normalizedName AS tag, count(DISTINCT t.id) AS n_tag_ids, count(DISTINCT t.poolId) AS n_pools,
       count(DISTINCT m.itemRevisionId) AS n_revisions,
       count(DISTINCT t.id) FILTER (m.itemTagId IS NULL) AS n_unused_ids
FROM item_tag t
LEFT JOIN (SELECT * FROM item_tag_mapping SEMI JOIN item_revision ON id = itemRevisionId) m ON m.itemTagId = t.id
WHERE t.normalizedName IS NOT NULL
GROUP BY tag
