-- Every matching pair of a container row and a member row.
SELECT *, coalesce(created_at > TIMESTAMP '2023-10-01', false) AS recent
FROM (
    SELECT p.ownerId AS user_id, 'pool' AS source, 'pool' AS kind, p.id AS container_id, p.title AS context,
           i.id AS member_id, i.createdAt AS created_at
    FROM pool p JOIN item i ON i.poolId = p.id
    UNION ALL
    SELECT c.ownerId, 'challenge',
           CASE WHEN c.renderType IN ('ASSESSMENT', 'LIVE', 'VIDEO') THEN lower(c.renderType) ELSE 'other' END,
           c.id, c.title, m.itemRevisionId, m.createdAt
    FROM challenge c JOIN challenge_item m ON m.challengeId = c.id
)
