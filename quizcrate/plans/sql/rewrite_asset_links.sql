-- Each text is cut at its links, and put together again piece by piece.
WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS n, 'https://assets\.example\.com/([a-zA-Z0-9_-]+-[0-9]+\.[a-zA-Z]+)' AS link, *
    FROM item_revision
),
fields AS (
    SELECT n, id, link, unnest([1, 2, 3]) AS field, unnest([title, itemDoc, explanationDoc]) AS old FROM numbered
),
pieces AS (
    SELECT n, field, generate_subscripts(regexp_split_to_array(old, link), 1) AS i,
           unnest(regexp_split_to_array(old, link)) AS lead, unnest(regexp_extract_all(old, link, 1)) AS asset_name
    FROM fields
),
texts AS (
    SELECT n, field, count(content) AS rewritten, count(asset_name) - count(content) AS kept,
           string_agg(
               concat(lead, if(content IS NULL, 'https://assets.example.com/', 'images/') || asset_name), '' ORDER BY i
           ) AS text
    FROM pieces LEFT JOIN asset USING (asset_name)
    GROUP BY n, field
)
SELECT id AS revision_id, max(text) FILTER (field = 1) AS title, max(text) FILTER (field = 2) AS item_doc,
       max(text) FILTER (field = 3) AS explanation_doc,
       coalesce(sum(rewritten), 0)::BIGINT AS n_rewritten, coalesce(sum(kept), 0)::BIGINT AS n_left
FROM fields LEFT JOIN texts USING (n, field)
GROUP BY n, id
