SELECT user_id, count(*) AS pool_items FROM entries WHERE source = 'pool' GROUP BY user_id
