SELECT * EXCLUDE (user_rows) FROM unique_owners JOIN content_counts USING (user_id) WHERE all_items > 10
