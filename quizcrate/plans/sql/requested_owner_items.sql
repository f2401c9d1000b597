SELECT *
FROM project_item_record
WHERE user_id IN (SELECT user_id FROM content_counts WHERE all_items <= 10 AND recent_items > 0)
