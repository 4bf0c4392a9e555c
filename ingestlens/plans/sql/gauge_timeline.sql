WITH active_seconds AS (
    SELECT DISTINCT time_bucket(INTERVAL 1 SECOND, arrived_at) AS second_start,
        second_start + INTERVAL 1 SECOND AS second_end
    FROM (SELECT arrived_at FROM ingest_notices UNION ALL SELECT arrived_at FROM reports)
),
readings AS (
    SELECT * FROM reports
    QUALIFY row_number() OVER (PARTITION BY arrived_at ORDER BY batch_id DESC) = 1
)
SELECT second_start, batch_id,
    if(batch_id IS NULL, 0, throughput) AS throughput,
    if(batch_id IS NULL, 0, min_latency) AS min_latency,
    if(batch_id IS NULL, 0, avg_latency) AS avg_latency,
    if(batch_id IS NULL, 0, max_latency) AS max_latency,
    (epoch_us(second_end) - epoch_us(arrived_at)) / 1e6 AS stale_seconds
FROM active_seconds ASOF LEFT JOIN readings ON second_end > arrived_at
