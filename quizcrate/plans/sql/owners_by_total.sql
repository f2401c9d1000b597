SELECT user_id, username, all_items, row_number() OVER (ORDER BY all_items DESC, user_id) AS position
FROM owner_profiles
