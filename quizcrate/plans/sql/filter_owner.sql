SELECT ownerId AS user_id, source, container.id AS container_id, title AS context
FROM (
    SELECT 'pool' AS source, id, ownerId, title FROM pool
    UNION ALL
    SELECT 'challenge', id, ownerId, title FROM challenge
) container
JOIN app_user ON app_user.id = ownerId
WHERE ownerId IN (SELECT p.user_id FROM owner_profiles p)
