WITH reached AS (
    SELECT 'challenge' AS source, id AS member_id, count(*) AS n FROM item_revision GROUP BY ALL
    UNION ALL
    SELECT 'pool', draftItemId, count(*) FROM item_revision GROUP BY ALL
),
gaps AS (
    SELECT user_id, count(*) FILTER (n IS NULL AND source = 'pool') AS no_draft,
           count(*) FILTER (n IS NULL AND source = 'challenge') AS no_revision,
           coalesce(sum(n - 1), 0)::BIGINT AS extra
    FROM entries LEFT JOIN reached USING (source, member_id)
    GROUP BY user_id
)
SELECT user_id, all_items, no_draft, no_revision, extra, user_rows, coalesce(n, 0) AS n_records
FROM owner_profiles JOIN gaps USING (user_id) JOIN unique_owners USING (user_id)
LEFT JOIN (SELECT user_id, count(*) AS n FROM owner_items GROUP BY ALL) USING (user_id)
