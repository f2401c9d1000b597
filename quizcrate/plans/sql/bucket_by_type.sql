SELECT id AS challenge_id, ownerId AS user_id,
       CASE WHEN renderType IN ('ASSESSMENT', 'LIVE', 'VIDEO') THEN lower(renderType) ELSE 'other' END AS bucket,
       n_placements
FROM challenge JOIN (SELECT challengeId AS id, count(*) AS n_placements FROM challenge_item GROUP BY 1) USING (id)
