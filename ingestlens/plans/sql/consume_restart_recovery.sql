SELECT time_bucket(INTERVAL 1 MINUTE, created_at) AS minute_start,
    count(*) AS documents, count(sent_at) AS stamped,
    min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at, count(*) AS published_count
FROM sent_users
GROUP BY ALL
