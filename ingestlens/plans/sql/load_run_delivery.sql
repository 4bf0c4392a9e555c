WITH delivered AS (
    SELECT folder, file_id,
        (
            SELECT epoch_us(min(created_at)) FROM stored_users
            WHERE stored_users.email = shard_records.email AND stored_users.password = shard_records.password
        ) - epoch_us(ready_shards.modified_at) AS delivery_us
    FROM shard_records JOIN ready_shards USING (file_id)
)
SELECT folder, count(DISTINCT file_id) AS shards, count(*) AS records, count(delivery_us) AS stored_records,
    avg(delivery_us) / 1e6 AS avg_delivery_seconds, max(delivery_us) / 1e6 AS max_delivery_seconds
FROM delivered
GROUP BY folder
