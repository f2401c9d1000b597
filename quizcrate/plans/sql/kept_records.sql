-- The records of kept owners, with their JSON and the names in their image links.
SELECT *,
       CASE WHEN explanation_doc IS NULL
            THEN to_json(struct_pack(user_id, context, item_id, item_title, item_doc, tags))
            ELSE to_json(struct_pack(user_id, context, item_id, item_title, item_doc, explanation_doc, tags))
       END::VARCHAR AS json,
       flatten([
           regexp_extract_all(text, 'https://assets\.example\.com/([a-zA-Z0-9_-]+-[0-9]+\.[a-zA-Z]+)', 1)
           FOR text IN list_concat([user_id, context, item_id, item_title, item_doc, explanation_doc], tags)
           IF text IS NOT NULL
       ]) AS links
FROM all_records SEMI JOIN owner_profiles USING (user_id)
