SELECT coalesce(month, 'all') AS month, coalesce(kind, 'all') AS kind, count(*) AS n_entries,
       count(DISTINCT user_id) AS n_owners
FROM (
    SELECT user_id, kind, coalesce(strftime(created_at, '%Y-%m'), 'unknown') AS month
    FROM entries JOIN unique_owners USING (user_id)
) dated
GROUP BY CUBE (dated.month, dated.kind)
HAVING count(*) > 0
