SELECT user_id, context, item_id, item_title, item_doc, explanation_doc, tags
FROM kept_records
WHERE source = 'challenge'
