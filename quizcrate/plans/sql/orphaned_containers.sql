WITH orphans AS (
    SELECT source, ownerId, count(*) AS n_containers
    FROM (SELECT 'pool' AS source, ownerId FROM pool UNION ALL SELECT 'challenge', ownerId FROM challenge)
    ANTI JOIN app_user ON id = ownerId
    GROUP BY ALL
)
SELECT o.source, ownerId AS owner_id, n_containers, count(e.source) AS n_entries,
       count(*) FILTER (recent) AS n_recent, max(created_at) AS last_created
FROM orphans o LEFT JOIN entries e ON e.source = o.source AND e.user_id IS NOT DISTINCT FROM o.ownerId
GROUP BY ALL
