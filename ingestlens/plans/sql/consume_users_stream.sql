SELECT name, age, email, password, city, sent_at, created_at
FROM sent_users
