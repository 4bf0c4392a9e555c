WITH checks(doc_id, field_name, is_missing, holds) AS (
    SELECT doc_id, 'name', name IS NULL, regexp_full_match(name, 'User_[0-9]+') FROM stored_users
    UNION ALL
    SELECT doc_id, 'age', age IS NULL, age BETWEEN 18 AND 99 FROM stored_users
    UNION ALL
    SELECT doc_id, 'email', email IS NULL, email = name || '@example.com' FROM stored_users
    UNION ALL
    SELECT doc_id, 'password', password IS NULL,
        regexp_full_match(password, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
    FROM stored_users
    UNION ALL
    SELECT doc_id, 'city', city IS NULL, city IN ('Paris', 'Nice', 'Toulon', 'Lyon') FROM stored_users
    UNION ALL
    SELECT doc_id, 'sent_at', sent_at IS NULL, sent_at <= created_at FROM stored_users
)
SELECT doc_id, field_name, if(is_missing, 'missing', 'invalid') AS problem
FROM checks
WHERE holds IS NOT TRUE
