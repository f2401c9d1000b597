SELECT id AS user_id, username, email, googleEmail AS google_email, count(*) OVER (PARTITION BY id) AS user_rows
FROM app_user
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY username DESC NULLS LAST, email DESC NULLS LAST, googleEmail DESC NULLS LAST
) = 1
