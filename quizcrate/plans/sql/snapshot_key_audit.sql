WITH all_rows(table_name, key, whole) AS (
    SELECT 'app_user', [id], to_json(t) FROM app_user t
    UNION ALL SELECT 'pool', [id], to_json(t) FROM pool t
    UNION ALL SELECT 'item', [id], to_json(t) FROM item t
    UNION ALL SELECT 'challenge', [id], to_json(t) FROM challenge t
    UNION ALL SELECT 'challenge_item', [challengeId, itemRevisionId], to_json(t) FROM challenge_item t
    UNION ALL SELECT 'item_revision', [id], to_json(t) FROM item_revision t
    UNION ALL SELECT 'item_tag', [id], to_json(t) FROM item_tag t
    UNION ALL SELECT 'item_tag_mapping', [itemRevisionId, itemTagId], to_json(t) FROM item_tag_mapping t
),
per_key AS (
    SELECT table_name, list_count(key) = len(key) AS complete, count(*) AS copies, count(DISTINCT whole) AS variants
    FROM all_rows
    GROUP BY table_name, key
)
SELECT table_name, coalesce(sum(copies), 0)::BIGINT AS n_rows,
       coalesce(sum(copies) FILTER (NOT complete), 0)::BIGINT AS n_null_key,
       coalesce(sum(copies - variants), 0)::BIGINT AS n_repeated_rows,
       count(*) FILTER (complete AND copies > 1) AS n_repeated_keys,
       count(*) FILTER (complete AND variants > 1) AS n_conflicting_keys
FROM unnest([
    'app_user', 'pool', 'item', 'challenge', 'challenge_item', 'item_revision', 'item_tag', 'item_tag_mapping'
]) listed(table_name)
LEFT JOIN per_key USING (table_name)
GROUP BY table_name
