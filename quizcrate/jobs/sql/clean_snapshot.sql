-- Each table shrinks in four steps: to distinct rows, rows with keys, one row per id, and rows with parents.
WITH users_keyed AS (SELECT DISTINCT * FROM app_user WHERE id IS NOT NULL),
pools_keyed AS (SELECT DISTINCT * FROM pool WHERE id IS NOT NULL AND ownerId IS NOT NULL),
challenges_keyed AS (SELECT DISTINCT * FROM challenge WHERE id IS NOT NULL AND ownerId IS NOT NULL),
items_keyed AS (SELECT DISTINCT * FROM item WHERE id IS NOT NULL AND poolId IS NOT NULL),
tags_keyed AS (SELECT DISTINCT * FROM item_tag WHERE id IS NOT NULL AND poolId IS NOT NULL),
revisions_keyed AS (SELECT DISTINCT * FROM item_revision WHERE id IS NOT NULL),
placements_keyed AS (
    SELECT DISTINCT * FROM challenge_item WHERE challengeId IS NOT NULL AND itemRevisionId IS NOT NULL
),
mappings_keyed AS (
    SELECT DISTINCT * FROM item_tag_mapping WHERE itemRevisionId IS NOT NULL AND itemTagId IS NOT NULL
),
users AS (SELECT DISTINCT id FROM users_keyed),
pools AS (SELECT id FROM pools_keyed GROUP BY id HAVING max(ownerId) IN (FROM users)),
challenges AS (SELECT id FROM challenges_keyed GROUP BY id HAVING max(ownerId) IN (FROM users)),
items AS (SELECT id FROM items_keyed GROUP BY id HAVING max(poolId) IN (FROM pools)),
tags AS (
    SELECT id FROM tags_keyed GROUP BY id
    HAVING first(poolId ORDER BY normalizedName DESC NULLS LAST, poolId DESC) IN (FROM pools)
),
revisions AS (
    SELECT id FROM revisions_keyed GROUP BY id HAVING max(draftItemId) IS NULL OR max(draftItemId) IN (FROM items)
),
placements AS (FROM placements_keyed WHERE challengeId IN (FROM challenges) AND itemRevisionId IN (FROM revisions)),
mappings AS (FROM mappings_keyed WHERE itemRevisionId IN (FROM revisions) AND itemTagId IN (FROM tags)),
sizes(table_name, n_all, n_distinct, n_keyed, n_unique, n_clean) AS (
    SELECT 'app_user', * FROM (SELECT count(*), count(DISTINCT t) FROM app_user t),
        (SELECT count(*), count(DISTINCT id) FROM users_keyed), (SELECT count(*) FROM users)
    UNION ALL SELECT 'pool', * FROM (SELECT count(*), count(DISTINCT t) FROM pool t),
        (SELECT count(*), count(DISTINCT id) FROM pools_keyed), (SELECT count(*) FROM pools)
    UNION ALL SELECT 'challenge', * FROM (SELECT count(*), count(DISTINCT t) FROM challenge t),
        (SELECT count(*), count(DISTINCT id) FROM challenges_keyed), (SELECT count(*) FROM challenges)
    UNION ALL SELECT 'item', * FROM (SELECT count(*), count(DISTINCT t) FROM item t),
        (SELECT count(*), count(DISTINCT id) FROM items_keyed), (SELECT count(*) FROM items)
    UNION ALL SELECT 'item_tag', * FROM (SELECT count(*), count(DISTINCT t) FROM item_tag t),
        (SELECT count(*), count(DISTINCT id) FROM tags_keyed), (SELECT count(*) FROM tags)
    UNION ALL SELECT 'item_revision', * FROM (SELECT count(*), count(DISTINCT t) FROM item_revision t),
        (SELECT count(*), count(DISTINCT id) FROM revisions_keyed), (SELECT count(*) FROM revisions)
    UNION ALL SELECT 'challenge_item', * FROM (SELECT count(*), count(DISTINCT t) FROM challenge_item t),
        (SELECT count(*), count(*) FROM placements_keyed), (SELECT count(*) FROM placements)
    UNION ALL SELECT 'item_tag_mapping', * FROM (SELECT count(*), count(DISTINCT t) FROM item_tag_mapping t),
        (SELECT count(*), count(*) FROM mappings_keyed), (SELECT count(*) FROM mappings)
)
SELECT *
FROM (
    SELECT table_name, unnest(['repeated', 'null_key', 'conflict', 'dangling', 'clean']) AS outcome,
           unnest([n_all - n_distinct, n_distinct - n_keyed, n_keyed - n_unique, n_unique - n_clean, n_clean]) AS n_rows
    FROM sizes
)
WHERE n_rows > 0
