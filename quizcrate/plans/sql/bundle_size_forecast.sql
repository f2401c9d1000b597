WITH texts AS (
    SELECT user_id, count(*) AS n, strlen(string_agg(json, ',')) AS size FROM kept_records GROUP BY user_id
),
images AS (SELECT user_id, count(*) AS n, sum(n_bytes)::BIGINT AS size FROM resolve_assets GROUP BY user_id)
SELECT user_id, coalesce(texts.n, 0) AS n_records, coalesce(texts.size, 0) + 2 AS json_bytes,
       coalesce(images.n, 0) AS n_images, coalesce(images.size, 0) AS image_bytes,
       json_bytes + image_bytes AS total_bytes
FROM owner_profiles LEFT JOIN texts USING (user_id) LEFT JOIN images USING (user_id)
