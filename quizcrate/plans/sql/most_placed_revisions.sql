SELECT *, (row_number() OVER (ORDER BY n_challenges DESC, revision_id))::INTEGER AS position
FROM (
    SELECT r.id AS revision_id, max(r.title) AS title, count(DISTINCT c.id) AS n_challenges,
           count(DISTINCT c.ownerId) AS n_owners
    FROM challenge_item JOIN challenge c ON c.id = challengeId JOIN item_revision r ON r.id = itemRevisionId
    GROUP BY r.id
)
QUALIFY position <= 100
