SELECT user_id, source, context, item_id, created_at FROM kept_records
