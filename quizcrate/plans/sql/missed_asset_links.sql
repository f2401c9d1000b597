WITH runs AS (
    SELECT revision_id, unnest(regexp_extract_all(
        replace(text, '\/', '/'), '(?i:https?://assets\.example\.com/)([A-Za-z0-9._/-]*)', 1
    )) AS run
    FROM revision_texts
    WHERE revision_id IS NOT NULL
),
missed AS (
    SELECT revision_id, rtrim(split_part(run, '/', -1), '.') AS asset_name FROM runs
    EXCEPT
    SELECT revision_id, asset_name FROM extract_asset_urls
)
SELECT revision_id, asset_name, content IS NOT NULL AS stored
FROM missed LEFT JOIN asset USING (asset_name)
WHERE asset_name != ''
