SELECT revision_id, field, generate_subscripts(names, 1)::INTEGER AS ordinal,
       'https://assets.example.com/' || unnest(names) AS url, unnest(names) AS asset_name
FROM (
    SELECT *, regexp_extract_all(text, 'https://assets\.example\.com/([a-zA-Z0-9_-]+-[0-9]+\.[a-zA-Z]+)', 1) AS names
    FROM revision_texts
)
