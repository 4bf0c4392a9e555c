WITH visits AS (
    SELECT visit_id, opened_at, coalesce(closed_at, 'infinity') AS closed_at FROM dashboard_visits
),
noticed AS (
    SELECT visit_id, coalesce(sum(record_count), 0)::BIGINT AS total_ingested
    FROM visits LEFT JOIN ingest_notices ON arrived_at >= opened_at AND arrived_at < closed_at
    GROUP BY visit_id
),
reported AS (
    SELECT visit_id, coalesce(sum(record_count), 0)::BIGINT AS db_count,
        max(struct_pack(arrived_at, batch_id, throughput, avg_latency)) AS latest
    FROM visits LEFT JOIN reports ON arrived_at >= opened_at AND arrived_at < closed_at
    GROUP BY visit_id
)
SELECT visit_id, total_ingested, db_count, greatest(total_ingested - db_count, 0) AS lag,
    if(latest.batch_id IS NULL, 0, latest.throughput) AS throughput,
    if(latest.batch_id IS NULL, 0, latest.avg_latency) AS avg_latency
FROM noticed JOIN reported USING (visit_id)
