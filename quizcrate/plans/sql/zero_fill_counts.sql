SELECT user_id, coalesce(COLUMNS('_items$'), 0) FROM attach_counts
