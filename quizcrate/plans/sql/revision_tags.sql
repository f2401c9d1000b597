SELECT revision_id, list(tag ORDER BY tag NULLS LAST) AS tags, count(*) AS n_tags
FROM join_tag_bridge
GROUP BY revision_id
