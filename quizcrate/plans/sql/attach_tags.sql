SELECT id AS item_id, title AS item_title, tags FROM item_revision LEFT JOIN revision_tags ON revision_id = id
