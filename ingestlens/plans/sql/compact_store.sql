SELECT *, count(*) OVER same AS copies
FROM stored_users
WHERE sent_at IS NOT NULL
WINDOW same AS (PARTITION BY name, age, email, password, city, sent_at)
QUALIFY row_number() OVER (same ORDER BY created_at, doc_id) = 1
UNION ALL
SELECT *, 1 FROM stored_users WHERE sent_at IS NULL
