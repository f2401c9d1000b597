SELECT field,
       CASE WHEN text IS NULL THEN 'null'
            WHEN regexp_full_match(text, '[ \x09-\x0D]*') THEN 'empty'
            WHEN NOT regexp_matches(text, '^[ \x09-\x0D]*[\[{]') THEN 'plain_text'
            WHEN json_valid(text) THEN 'json'
            ELSE 'broken_json' END AS shape,
       count(*) AS n_rows, coalesce(sum(strlen(text)), 0)::BIGINT AS n_bytes
FROM revision_texts
WHERE field != 'title'
GROUP BY ALL
