SELECT partition_id, msg_offset,
    EXISTS (
        SELECT 1 FROM consumer_offsets o
        WHERE o.partition_id = m.partition_id AND committed_at IS NULL AND next_offset > msg_offset
    ) AS replayed,
    name, age, email, password, city, sent_at
FROM sent_users m
WHERE NOT EXISTS (
    SELECT 1 FROM consumer_offsets o
    WHERE o.partition_id = m.partition_id AND committed_at IS NOT NULL AND next_offset > msg_offset
)
