WITH positions AS (
    SELECT partition_id, max(next_offset) FILTER (committed_at IS NOT NULL) AS committed_offset
    FROM consumer_offsets
    GROUP BY partition_id
),
compared AS (
    SELECT *, msg_offset >= coalesce(committed_offset, msg_offset) AS is_pending
    FROM user_messages FULL JOIN positions USING (partition_id)
)
SELECT partition_id, max(msg_offset) + 1 AS end_offset, committed_offset,
    count(*) FILTER (is_pending) AS pending_messages,
    coalesce(sum(octet_length(value)) FILTER (is_pending), 0)::BIGINT AS pending_bytes,
    min(appended_at) FILTER (is_pending) AS oldest_pending_at
FROM compared
GROUP BY partition_id, committed_offset
