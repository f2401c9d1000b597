WITH files AS (
    SELECT CASE WHEN contains(asset_name, '.') THEN split_part(asset_name, '.', -1) ELSE '' END AS suffix,
           translate(suffix, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS extension,
           CASE WHEN content IS NULL THEN 'unreadable'
                WHEN octet_length(content) = 0 THEN 'empty'
                WHEN hex(content) LIKE '89504E470D0A1A0A%' THEN 'png'
                WHEN hex(content) LIKE 'FFD8FF%' THEN 'jpeg'
                WHEN hex(content) LIKE '47494638%' THEN 'gif'
                WHEN hex(content) LIKE '3C737667%' THEN 'svg'
                ELSE 'other' END AS detected,
           coalesce(octet_length(content), 0) AS size
    FROM asset
)
SELECT extension, detected,
       extension || ':' || detected IN ('png:png', 'jpg:jpeg', 'jpeg:jpeg', 'gif:gif', 'svg:svg') AS agrees,
       count(*) AS n_files, sum(size)::BIGINT AS n_bytes
FROM files
GROUP BY extension, detected
