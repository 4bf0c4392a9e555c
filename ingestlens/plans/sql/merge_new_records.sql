SELECT name, age, email, password, city, sent_at, created_at, false AS inserted
FROM stored_users
UNION ALL
SELECT name, age, email, password, city, sent_at, created_at, true
FROM sent_users ANTI JOIN stored_users USING (email, password)
WHERE email IS NOT NULL AND password IS NOT NULL
QUALIFY row_number()
    OVER (PARTITION BY email, password ORDER BY appended_at, partition_id, msg_offset) = 1
