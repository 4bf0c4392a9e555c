SELECT time_bucket(INTERVAL 250 MILLISECOND, arrived_at) AS tick_start,
    count(*) AS requests, sum(record_count)::BIGINT AS record_count
FROM ingest_notices
GROUP BY tick_start
