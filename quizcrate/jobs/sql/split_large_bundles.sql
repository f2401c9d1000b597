WITH placed AS MATERIALIZED (
    SELECT user_id, item_id, links, n, (1 + (n - 1) // 500)::INTEGER AS volume
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY user_id
            ORDER BY source = 'pool', item_id NULLS FIRST, context NULLS FIRST, item_title NULLS FIRST,
                     item_doc NULLS FIRST, explanation_doc NULLS FIRST
        ) AS n
        FROM kept_records
    )
),
texts AS (
    SELECT user_id, volume, count(*) AS n_records, first(item_id ORDER BY n) AS first_item_id,
           last(item_id ORDER BY n) AS last_item_id
    FROM placed
    GROUP BY ALL
),
images AS (
    SELECT user_id, volume, count(*) AS n_images, sum(octet_length(content))::BIGINT AS image_bytes
    FROM (SELECT DISTINCT user_id, volume, unnest(links) AS asset_name FROM placed) JOIN asset USING (asset_name)
    WHERE content IS NOT NULL
    GROUP BY ALL
)
SELECT user_id, coalesce(texts.volume, 1) AS volume,
       'zipped/' || username || '/' || coalesce(texts.volume, 1) || '.zip' AS path,
       coalesce(n_records, 0) AS n_records, first_item_id, last_item_id,
       coalesce(n_images, 0) AS n_images, coalesce(image_bytes, 0) AS image_bytes
FROM exported_owners LEFT JOIN texts USING (user_id) LEFT JOIN images USING (user_id, volume)
