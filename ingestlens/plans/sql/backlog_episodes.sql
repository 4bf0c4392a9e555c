WITH arrivals AS (
    SELECT arrived_at, record_count AS growth FROM ingest_notices
    UNION ALL
    SELECT arrived_at, -record_count FROM first_reports
),
ticks AS (
    SELECT time_bucket(INTERVAL 250 MILLISECOND, arrived_at) AS tick,
        sum(sum(growth)) OVER (ORDER BY tick) AS backlog
    FROM arrivals
    GROUP BY tick
),
labelled AS (
    SELECT *, min(CASE WHEN backlog <= 10000 THEN tick END) OVER (ORDER BY tick DESC) AS ended_at
    FROM ticks
)
SELECT min(tick) AS started_at, ended_at, max(backlog)::BIGINT AS peak_lag,
    first(tick ORDER BY backlog DESC, tick) AS peak_at,
    (epoch_us(ended_at) - epoch_us(peak_at)) / 1e6 AS recovery_seconds
FROM labelled
WHERE backlog > 10000
GROUP BY ended_at
