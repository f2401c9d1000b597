-- What each exported owner's archive holds. Its compressed size is not stated.
SELECT user_id, username, archive AS path, n_records, n_images, image_bytes, coalesce(n, 0) AS n_missing,
       n_images + 2 AS n_files
FROM exported_owners JOIN bundle_size_forecast USING (user_id)
LEFT JOIN (SELECT user_id, count(*) AS n FROM missing_assets GROUP BY ALL) USING (user_id)
