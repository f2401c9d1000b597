SELECT *, row_number() OVER (ORDER BY recent_items, user_id) AS position FROM recent_counts
