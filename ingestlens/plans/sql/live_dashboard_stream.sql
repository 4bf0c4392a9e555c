WITH state AS (
    SELECT (SELECT coalesce(sum(record_count), 0) FROM ingest_notices)::BIGINT AS total_ingested,
        coalesce(sum(record_count), 0)::BIGINT AS db_count,
        last(reports ORDER BY arrived_at, batch_id) AS latest
    FROM reports
)
SELECT total_ingested, db_count, greatest(total_ingested - db_count, 0) AS lag,
    if(latest IS NULL, 0, latest.throughput) AS throughput,
    if(latest IS NULL, 0, latest.min_latency) AS min_latency,
    if(latest IS NULL, 0, latest.avg_latency) AS avg_latency,
    if(latest IS NULL, 0, latest.max_latency) AS max_latency
FROM state
