SELECT * FROM null_safe_total WHERE all_items > 10
