SELECT user_id, source, container_id, member_id, created_at FROM entries
