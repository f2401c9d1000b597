SELECT *,
       CASE WHEN status = 'ok' THEN 'unzipped/' || username END AS folder,
       CASE WHEN status = 'ok' THEN 'zipped/' || username || '.zip' END AS archive
FROM (
    SELECT user_id, username,
           CASE WHEN coalesce(username, '') = '' THEN 'empty'
                WHEN trim(username, '.') = '' OR regexp_matches(username, '[/\\\x00-\x1f]') THEN 'unsafe'
                WHEN strlen(username) > 251 THEN 'too_long'
                WHEN count(*) OVER (PARTITION BY username) > 1 THEN 'shared'
                ELSE 'ok' END AS status
    FROM owner_profiles
)
