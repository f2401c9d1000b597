SELECT user_id, item_id, unnest(links) AS asset_name FROM kept_records
