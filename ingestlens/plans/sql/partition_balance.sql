WITH loads AS (
    SELECT timezone('UTC', appended_at)::DATE AS appended_on, partition_id, count(*) AS messages,
        sum(value_bytes)::BIGINT AS total_bytes, max(value_bytes) AS largest_bytes
    FROM sent_users
    GROUP BY ALL
)
SELECT *,
    messages / sum(messages) OVER (PARTITION BY appended_on) AS message_share,
    messages / avg(messages) OVER (PARTITION BY appended_on) AS load_ratio
FROM loads
