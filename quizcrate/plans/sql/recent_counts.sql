SELECT user_id, count(*) FILTER (source = 'pool') AS pool_items,
       count(*) FILTER (source = 'challenge') AS challenge_items, count(*) AS recent_items
FROM entries JOIN unique_owners USING (user_id)
WHERE recent
GROUP BY user_id
