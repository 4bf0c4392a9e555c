WITH tried AS (
    SELECT epoch_us(appended_at) AS appended_us, unnest([500, 2000, 10000, 60000]) AS interval_ms
    FROM user_messages
),
cut AS (
    SELECT interval_ms, count(*) AS size,
        sum(interval_ms * 1000 - appended_us % (interval_ms * 1000)) AS waited_us
    FROM tried
    GROUP BY interval_ms, appended_us // (interval_ms * 1000)
)
SELECT interval_ms, count(*) AS batches, max(size) AS max_batch, avg(size) AS avg_batch,
    sum(waited_us) / sum(size) / 1e6 AS avg_wait_seconds,
    max(size) / (interval_ms / 1000) AS peak_throughput
FROM cut
GROUP BY interval_ms
