-- The records of all owners, whatever their size, with the source and time of their entries.
WITH reached AS (
    SELECT e.*, r.* FROM entries e JOIN item_revision r ON r.id = e.member_id WHERE e.source = 'challenge'
    UNION ALL
    SELECT e.*, r.* FROM entries e JOIN item_revision r ON r.draftItemId = e.member_id WHERE e.source = 'pool'
)
SELECT user_id, context, reached.id AS item_id, title AS item_title, itemDoc AS item_doc,
       explanationDoc AS explanation_doc, tags, source, created_at
FROM reached JOIN app_user ON app_user.id = user_id LEFT JOIN revision_tags ON revision_id = reached.id
