SELECT *, (sum(n_new) OVER history)::BIGINT AS n_total, sum(n_new) OVER history > 10 AS qualifies,
       lead(month) OVER history AS valid_until
FROM (
    SELECT user_id, date_trunc('month', created_at)::DATE AS month, count(*) AS n_new
    FROM entries JOIN unique_owners USING (user_id)
    WHERE created_at IS NOT NULL
    GROUP BY ALL
)
WINDOW history AS (PARTITION BY user_id ORDER BY month)
