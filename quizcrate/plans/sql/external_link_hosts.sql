SELECT host, count(*) AS n_links, count(DISTINCT revision_id) AS n_revisions
FROM (
    SELECT revision_id, lower(unnest(regexp_extract_all(
        replace(text, '\/', '/'), '[Hh][Tt][Tt][Pp][Ss]?://([A-Za-z0-9.-]+)', 1
    ))) AS host
    FROM revision_texts
)
WHERE host != 'assets.example.com'
GROUP BY host
