SELECT * EXCLUDE (source, created_at) FROM all_records
