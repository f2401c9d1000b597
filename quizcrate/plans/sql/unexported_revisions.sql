WITH leads AS (
    SELECT r.id, e.user_id FROM item_revision r JOIN entries e ON e.member_id = r.id WHERE source = 'challenge'
    UNION
    SELECT r.id, e.user_id FROM item_revision r JOIN entries e ON e.member_id = r.draftItemId WHERE source = 'pool'
)
SELECT r.id AS revision_id,
       CASE WHEN count(kept.user_id) > 0 THEN 'unusable_username'
            WHEN count(known.user_id) > 0 THEN 'below_threshold'
            WHEN count(leads.id) > 0 THEN 'unknown_owner'
            ELSE 'unattached' END AS reason,
       count(known.user_id) AS n_owners
FROM (
    SELECT id FROM item_revision WHERE id IS NOT NULL
    EXCEPT
    SELECT item_id FROM owner_items SEMI JOIN exported_owners USING (user_id)
) r
LEFT JOIN leads ON leads.id = r.id
LEFT JOIN unique_owners known ON known.user_id = leads.user_id
LEFT JOIN owner_profiles kept ON kept.user_id = leads.user_id
GROUP BY r.id
