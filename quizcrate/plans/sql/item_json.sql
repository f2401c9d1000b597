SELECT user_id, item_id, json FROM kept_records
