SELECT r.id AS revision_id, t.normalizedName AS tag
FROM item_revision r JOIN item_tag_mapping m ON m.itemRevisionId = r.id JOIN item_tag t ON t.id = m.itemTagId
