WITH queued AS (
    SELECT appended_at, count(*) OVER () AS backlog,
        row_number() OVER (ORDER BY appended_at, partition_id, msg_offset) AS place
    FROM user_messages
)
SELECT (place - 1) // ((backlog + 9) // 10) AS batch_no, count(*) AS record_count,
    min(appended_at) AS oldest_at, max(appended_at) AS newest_at,
    count(*) / 2 AS throughput, min(backlog - place) AS lag_after
FROM queued
GROUP BY batch_no
