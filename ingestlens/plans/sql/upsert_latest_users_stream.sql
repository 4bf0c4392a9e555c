SELECT email, doc_id, name, age, password, city, sent_at,
    count(*) OVER (PARTITION BY email) AS versions
FROM stored_users
WHERE email IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY email ORDER BY sent_at DESC NULLS LAST, doc_id DESC) = 1
