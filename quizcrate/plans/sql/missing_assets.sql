SELECT user_id, name AS asset_name, CASE WHEN asset.asset_name IS NULL THEN 'absent' ELSE 'unreadable' END AS reason,
       count(*) AS n_records, min(item_id) AS first_item_id
FROM (SELECT user_id, item_id, unnest(list_distinct(links)) AS name FROM kept_records)
LEFT JOIN asset ON asset.asset_name = name
WHERE content IS NULL
GROUP BY ALL
