SELECT user_id, all_items, recent_items FROM owner_profiles
