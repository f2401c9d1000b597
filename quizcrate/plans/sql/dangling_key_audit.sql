WITH links(table_name, column_name, keys, ids) AS (
    SELECT 'pool', 'ownerId', list(ownerId), (SELECT list(id) FROM app_user) FROM pool
    UNION ALL SELECT 'challenge', 'ownerId', list(ownerId), (SELECT list(id) FROM app_user) FROM challenge
    UNION ALL SELECT 'item', 'poolId', list(poolId), (SELECT list(id) FROM pool) FROM item
    UNION ALL SELECT 'item_tag', 'poolId', list(poolId), (SELECT list(id) FROM pool) FROM item_tag
    UNION ALL SELECT 'item_revision', 'draftItemId', list(draftItemId), (SELECT list(id) FROM item)
    FROM item_revision
    UNION ALL SELECT 'challenge_item', 'challengeId', list(challengeId), (SELECT list(id) FROM challenge)
    FROM challenge_item
    UNION ALL SELECT 'challenge_item', 'itemRevisionId', list(itemRevisionId), (SELECT list(id) FROM item_revision)
    FROM challenge_item
    UNION ALL SELECT 'item_tag_mapping', 'itemRevisionId', list(itemRevisionId), (SELECT list(id) FROM item_revision)
    FROM item_tag_mapping
    UNION ALL SELECT 'item_tag_mapping', 'itemTagId', list(itemTagId), (SELECT list(id) FROM item_tag)
    FROM item_tag_mapping
),
children AS (SELECT table_name, column_name, unnest(keys) AS key, true AS is_row FROM links),
parents AS (
    SELECT *, count(*) AS n FROM (SELECT table_name, column_name, unnest(ids) AS key FROM links) GROUP BY ALL
)
SELECT table_name, column_name, count(is_row) AS n_rows, count(is_row) - count(key) AS n_null,
       count(key) FILTER (n IS NULL) AS n_dangling, count(*) FILTER (n = 1) AS n_single,
       count(*) FILTER (n > 1) AS n_multiplied, count(DISTINCT key) FILTER (n IS NULL) AS n_dangling_keys
FROM (SELECT table_name, column_name FROM links)
LEFT JOIN children USING (table_name, column_name)
LEFT JOIN parents USING (table_name, column_name, key)
GROUP BY table_name, column_name
