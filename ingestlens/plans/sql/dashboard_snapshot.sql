-- A gauge goes to a decimal by way of its shortest text, so that 1.0005 counts as a half.
WITH state AS (
    SELECT (SELECT coalesce(sum(record_count), 0) FROM ingest_notices)::BIGINT AS ingested,
        coalesce(sum(record_count), 0)::BIGINT AS stored_total,
        last(reports ORDER BY arrived_at, batch_id) AS latest
    FROM reports
)
SELECT format('{:,}', ingested) AS total_ingested,
    format('{:,}', stored_total) AS db_count,
    format('{:,}', greatest(ingested - stored_total, 0)) AS lag,
    format('{:,}', round(if(latest IS NULL, 0, latest.throughput))::BIGINT) AS throughput,
    if(latest IS NULL, 0, latest.min_latency)::VARCHAR::DECIMAL(38, 3)::VARCHAR AS min_latency,
    if(latest IS NULL, 0, latest.avg_latency)::VARCHAR::DECIMAL(38, 3)::VARCHAR AS avg_latency,
    if(latest IS NULL, 0, latest.max_latency)::VARCHAR::DECIMAL(38, 3)::VARCHAR AS max_latency
FROM state
