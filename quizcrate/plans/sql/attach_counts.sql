SELECT * FROM (SELECT user_id FROM unique_owners) LEFT JOIN content_counts USING (user_id)
