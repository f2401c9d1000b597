SELECT 'pool' AS source, poolId AS container_id, id AS member_id, createdAt AS created_at
FROM item WHERE createdAt > TIMESTAMP '2023-10-01'
UNION ALL
SELECT 'challenge', challengeId, itemRevisionId, createdAt
FROM challenge_item WHERE createdAt > TIMESTAMP '2023-10-01'
