SELECT threshold::INTEGER AS threshold,
       count(*) FILTER (all_items > threshold) AS n_owners,
       coalesce(sum(all_items) FILTER (all_items > threshold), 0)::BIGINT AS n_items,
       coalesce(sum(all_items) FILTER (all_items <= threshold), 0)::BIGINT AS n_items_left,
       count(*) FILTER (all_items <= threshold AND recent_items > 0) AS n_active_left
FROM range(101) thresholds(threshold) LEFT JOIN zero_fill_counts ON true
GROUP BY threshold
