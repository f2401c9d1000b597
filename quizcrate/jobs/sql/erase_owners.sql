-- The rows that go when every owner without a recent entry is erased.
WITH idle AS (SELECT id FROM app_user WHERE id IS NOT NULL EXCEPT SELECT user_id FROM entries WHERE recent),
u AS (SELECT *, (id IN (SELECT id FROM idle)) IS TRUE AS removed FROM app_user),
p AS (SELECT *, (ownerId IN (SELECT id FROM idle)) IS TRUE AS removed FROM pool),
c AS (SELECT *, (ownerId IN (SELECT id FROM idle)) IS TRUE AS removed FROM challenge),
gone_pools AS (SELECT id FROM p GROUP BY id HAVING bool_and(removed)),
i AS (SELECT *, (poolId IN (SELECT id FROM gone_pools)) IS TRUE AS removed FROM item),
ci AS (
    SELECT *, (challengeId IN (SELECT id FROM c GROUP BY id HAVING bool_and(removed))) IS TRUE AS removed
    FROM challenge_item
),
leads AS (
    SELECT v.id, i.removed FROM item_revision v JOIN i ON i.id = v.draftItemId
    UNION ALL SELECT itemRevisionId, removed FROM ci
),
r AS (
    SELECT *, (CASE WHEN id IS NULL THEN draftItemId IN (SELECT id FROM i GROUP BY id HAVING bool_and(i.removed))
                    ELSE id IN (SELECT id FROM leads GROUP BY id HAVING bool_and(leads.removed)) END) IS TRUE AS removed
    FROM item_revision
),
m AS (SELECT *, (itemRevisionId IN (SELECT id FROM r WHERE r.removed)) IS TRUE AS removed FROM item_tag_mapping),
t AS (
    SELECT *, (poolId IN (SELECT id FROM gone_pools)) IS TRUE
              AND (id IN (SELECT itemTagId FROM m WHERE NOT m.removed)) IS NOT TRUE AS removed
    FROM item_tag
),
texts(text, removed) AS (
    SELECT title, removed FROM p
    UNION ALL SELECT title, removed FROM c
    UNION ALL SELECT unnest([title, itemDoc, explanationDoc]), removed FROM r
    UNION ALL SELECT normalizedName, removed FROM t
),
mentioned(name, removed) AS (
    SELECT unnest(regexp_extract_all(text, 'https://assets\.example\.com/([a-zA-Z0-9_-]+-[0-9]+\.[a-zA-Z]+)', 1)),
           removed
    FROM texts
),
keyed(table_name, key_value, removed) AS (
    SELECT 'app_user', id, removed FROM u
    UNION ALL SELECT 'pool', id, removed FROM p
    UNION ALL SELECT 'challenge', id, removed FROM c
    UNION ALL SELECT 'item', id, removed FROM i
    UNION ALL SELECT 'challenge_item', challengeId, removed FROM ci
    UNION ALL SELECT 'item_revision', id, removed FROM r
    UNION ALL SELECT 'item_tag_mapping', itemRevisionId, removed FROM m
    UNION ALL SELECT 'item_tag', id, removed FROM t
    UNION ALL SELECT 'asset', asset_name, true FROM asset
    WHERE asset_name IN (SELECT name FROM mentioned GROUP BY name HAVING bool_and(removed))
)
SELECT table_name, key_value, count(*) FILTER (removed) AS n_removed, count(*) FILTER (NOT removed) AS n_left
FROM keyed
GROUP BY table_name, key_value
HAVING bool_or(removed)
