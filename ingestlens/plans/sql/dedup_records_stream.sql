SELECT DISTINCT name, age, email, password, city, sent_at FROM sent_users WHERE sent_at IS NOT NULL
UNION ALL
SELECT name, age, email, password, city, sent_at FROM sent_users WHERE sent_at IS NULL
