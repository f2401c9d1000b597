-- One row per revision row and text field.
SELECT id AS revision_id, unnest(['title', 'itemDoc', 'explanationDoc']) AS field,
       unnest([title, itemDoc, explanationDoc]) AS text
FROM item_revision
