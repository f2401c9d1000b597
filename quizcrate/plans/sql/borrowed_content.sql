SELECT author.user_id AS author_id, borrower.user_id AS borrower_id, count(DISTINCT r.id) AS n_revisions,
       count(DISTINCT borrower.container_id) AS n_challenges
FROM item_revision r
JOIN entries author ON author.source = 'pool' AND author.member_id = r.draftItemId
JOIN entries borrower ON borrower.source = 'challenge' AND borrower.member_id = r.id
WHERE author.user_id != borrower.user_id
  AND author.user_id IN (SELECT id FROM app_user) AND borrower.user_id IN (SELECT id FROM app_user)
GROUP BY ALL
