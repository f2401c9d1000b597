WITH chosen AS (
    SELECT *, CASE WHEN regexp_full_match(email, ' *[^@\x00-\x20]+@[^@\x00-\x20]+ *') THEN 'email'
                   WHEN regexp_full_match(google_email, ' *[^@\x00-\x20]+@[^@\x00-\x20]+ *') THEN 'googleEmail'
                   ELSE 'none' END AS address_source,
           translate(
               trim(CASE address_source WHEN 'email' THEN email WHEN 'googleEmail' THEN google_email END, ' '),
               'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
           ) AS address
    FROM exported_owners
)
SELECT user_id, username, address, address_source, archive, count(address) OVER (PARTITION BY address) AS n_archives
FROM chosen
