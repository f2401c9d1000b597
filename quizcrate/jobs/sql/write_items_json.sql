SELECT user_id, folder || '/items.json' AS path, count(json) AS n_records, count(explanation_doc) AS n_explained,
       count(json) - count(tags) AS n_untagged, strlen(concat('[', string_agg(json, ','), ']')) AS n_bytes
FROM exported_owners LEFT JOIN kept_records USING (user_id)
GROUP BY user_id, folder
