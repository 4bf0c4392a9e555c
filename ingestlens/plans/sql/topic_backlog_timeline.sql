WITH timed AS (
    SELECT appended_at, (
        SELECT committed_at FROM consumer_offsets AS batch
        WHERE batch.partition_id = message.partition_id
            AND next_offset > msg_offset AND committed_at IS NOT NULL
        ORDER BY next_offset, batch_id LIMIT 1
    ) AS committed_at
    FROM user_messages AS message
),
minutes AS (
    SELECT time_bucket(INTERVAL 1 MINUTE, moved_at) AS window_start,
        count(*) FILTER (entered) AS appended, count(*) FILTER (NOT entered) AS consumed
    FROM (
        SELECT appended_at AS moved_at, true AS entered FROM timed
        UNION ALL SELECT committed_at, false FROM timed WHERE committed_at IS NOT NULL
    )
    GROUP BY window_start
)
SELECT *, (sum(appended - consumed) OVER (ORDER BY window_start))::BIGINT AS backlog
FROM minutes
