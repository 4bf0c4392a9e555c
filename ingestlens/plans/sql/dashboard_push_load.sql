WITH updates AS (
    SELECT arrived_at,
        (
            SELECT count(*) FROM dashboard_visits
            WHERE opened_at <= arrived_at AND (closed_at IS NULL OR arrived_at < closed_at)
        ) AS viewers
    FROM (SELECT arrived_at FROM ingest_notices UNION ALL SELECT arrived_at FROM reports)
)
SELECT time_bucket(INTERVAL 1 HOUR, arrived_at) AS hour_start,
    count(*) AS updates, max(viewers) AS peak_viewers, sum(viewers)::BIGINT AS pushes
FROM updates
GROUP BY hour_start
