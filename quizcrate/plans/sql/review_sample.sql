SELECT *, count(*) OVER (PARTITION BY band) AS band_owners
FROM (
    SELECT user_id, CASE WHEN all_items <= 50 THEN 'small' WHEN all_items <= 500 THEN 'medium' ELSE 'large' END AS band,
           all_items, archive
    FROM exported_owners
)
QUALIFY row_number() OVER (PARTITION BY band ORDER BY sha256(user_id)) <= 20
