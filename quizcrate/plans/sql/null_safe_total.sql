SELECT user_id, pool_items, challenge_items, pool_items + challenge_items AS all_items FROM zero_fill_counts
