WITH RECURSIVE directions AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0
), similar_pairs AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other_id
    FROM directions a JOIN directions b ON a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) END >= 0.9
), reachable(vec_id, reached_id) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT r.vec_id, p.other_id FROM reachable r JOIN similar_pairs p ON p.vec_id = r.reached_id
)
SELECT
    vec_id,
    (SELECT count(*) FROM similar_pairs p WHERE p.vec_id = r.vec_id) AS n_links,
    min(reached_id) AS component_id,
    vec_id = min(reached_id) AS kept
FROM reachable r
GROUP BY vec_id
