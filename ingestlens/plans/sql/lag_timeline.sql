WITH arrivals AS (
    SELECT arrived_at, record_count AS ingested, 0 AS reported FROM ingest_notices
    UNION ALL
    SELECT arrived_at, 0, record_count FROM reports
),
totals AS (
    SELECT time_bucket(INTERVAL 250 MILLISECOND, arrived_at) AS tick_start,
        sum(sum(ingested)) OVER (ORDER BY tick_start)::BIGINT AS total_ingested,
        sum(sum(reported)) OVER (ORDER BY tick_start)::BIGINT AS db_count
    FROM arrivals
    GROUP BY tick_start
)
SELECT *, greatest(total_ingested - db_count, 0) AS lag
FROM totals
