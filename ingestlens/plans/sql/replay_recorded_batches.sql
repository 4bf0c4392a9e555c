WITH batch_ends AS (
    SELECT * FROM consumer_offsets
    QUALIFY row_number() OVER (PARTITION BY partition_id, next_offset ORDER BY batch_id) = 1
),
consumed AS (
    SELECT batch_id,
        epoch_us(appended_at) - epoch_us(sent_at) AS transit_us,
        epoch_us(started_at) - epoch_us(appended_at) AS queueing_us,
        transit_us + queueing_us AS latency_us
    FROM sent_users m
    ASOF JOIN batch_ends b ON m.partition_id = b.partition_id AND m.msg_offset < b.next_offset
)
SELECT batch_id, count(*) AS record_count,
    min(latency_us) / 1e6 AS min_latency, max(latency_us) / 1e6 AS max_latency,
    avg(latency_us) / 1e6 AS avg_latency, avg(transit_us) / 1e6 AS avg_transit,
    avg(queueing_us) / 1e6 AS avg_queueing, count(*) / 2 AS throughput
FROM consumed
GROUP BY batch_id
