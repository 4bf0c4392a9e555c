WITH arrivals AS (
    SELECT arrived_at, record_count AS ingested, 0 AS reported FROM ingest_notices
    UNION ALL
    SELECT arrived_at, 0, record_count FROM reports
)
SELECT time_bucket(INTERVAL 10 SECOND, arrived_at) AS window_start,
    sum(ingested)::BIGINT AS ingested_records, sum(reported)::BIGINT AS stored_records,
    ingested_records - stored_records AS lag_growth
FROM arrivals
GROUP BY window_start
HAVING lag_growth > 10000
