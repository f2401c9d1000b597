WITH RECURSIVE addresses AS (
    SELECT DISTINCT id, address
    FROM (
        SELECT id, translate(
            trim(unnest([email, googleEmail]), ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS address
        FROM app_user
    )
    WHERE id IS NOT NULL AND regexp_full_match(address, '[^@\x00-\x20]+@[^@\x00-\x20]+')
),
reach(user_id, other) AS (
    SELECT user_id, user_id FROM unique_owners
    UNION
    SELECT user_id, b.id FROM reach JOIN addresses a ON a.id = other JOIN addresses b USING (address)
)
SELECT user_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY user_id
