WITH uses AS (
    SELECT user_id, tag, count(DISTINCT item_id) AS n_revisions
    FROM (SELECT user_id, item_id, unnest(tags) AS tag FROM owner_items)
    WHERE tag IS NOT NULL
    GROUP BY ALL
)
SELECT user_id, tag, n_revisions, n_revisions / n_held AS share,
       (row_number() OVER (PARTITION BY user_id ORDER BY n_revisions DESC, tag))::INTEGER AS position
FROM uses JOIN (SELECT user_id, count(DISTINCT item_id) AS n_held FROM owner_items GROUP BY ALL) USING (user_id)
QUALIFY position <= 5
