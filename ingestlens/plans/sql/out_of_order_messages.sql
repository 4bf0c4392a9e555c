WITH compared AS (
    SELECT partition_id, sent_at,
        epoch_us(max(sent_at) OVER earlier) - epoch_us(sent_at) AS distance_us
    FROM sent_users
    WINDOW earlier AS (
        PARTITION BY partition_id ORDER BY msg_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT partition_id, count(*) AS messages, count(sent_at) AS stamped,
    count(*) FILTER (distance_us > 0) AS behind,
    max(distance_us) FILTER (distance_us > 0) / 1e6 AS max_behind_seconds,
    avg(distance_us) FILTER (distance_us > 0) / 1e6 AS avg_behind_seconds
FROM compared
GROUP BY partition_id
