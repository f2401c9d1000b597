SELECT pool_id, tags FROM pool_tags ORDER BY pool_id LIMIT 10
