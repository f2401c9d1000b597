WITH texts(text) AS (
    SELECT title FROM pool
    UNION ALL SELECT title FROM challenge
    UNION ALL SELECT unnest([title, itemDoc, explanationDoc]) FROM item_revision
    UNION ALL SELECT normalizedName FROM item_tag
),
mentioned(name) AS (
    SELECT unnest(regexp_extract_all(text, 'https://assets\.example\.com/([a-zA-Z0-9_-]+-[0-9]+\.[a-zA-Z]+)', 1))
    FROM texts
)
SELECT asset_name,
       CASE WHEN asset_name IN (SELECT name FROM mentioned) THEN 'outside_export' ELSE 'unlinked' END AS link_state,
       octet_length(content) AS n_bytes
FROM asset ANTI JOIN distinct_owner_assets USING (asset_name)
