WITH named AS (SELECT DISTINCT revision_id, tag FROM join_tag_bridge WHERE tag IS NOT NULL),
counted AS (SELECT *, count(*) OVER (PARTITION BY tag) AS n FROM named)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
       count(*) * (SELECT count(DISTINCT revision_id) FROM named) / (a.n * b.n) AS lift
FROM counted a JOIN counted b ON a.revision_id = b.revision_id AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.n, b.n
HAVING count(*) >= 2
