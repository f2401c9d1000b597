SELECT ownerId AS user_id, renderType AS render_type,
       CASE WHEN renderType IN ('ASSESSMENT', 'LIVE', 'VIDEO') THEN lower(renderType) ELSE 'other' END AS bucket,
       count(*) AS n_placements
FROM challenge JOIN challenge_item ON challengeId = id
GROUP BY ALL
