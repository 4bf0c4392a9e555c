WITH arrivals AS (
    SELECT arrived_at, record_count AS growth, NULL AS latency FROM ingest_notices
    UNION ALL
    SELECT arrived_at, -record_count, avg_latency FROM first_reports
),
observed AS (
    SELECT latency,
        greatest(
            sum(growth) OVER (ORDER BY arrived_at) - sum(growth) OVER (PARTITION BY arrived_at), 0
        ) AS backlog
    FROM arrivals
)
SELECT count(*) AS examples,
    CASE WHEN count(DISTINCT backlog) > 1 THEN regr_intercept(latency, backlog) END AS intercept,
    CASE WHEN count(DISTINCT backlog) > 1 THEN regr_slope(latency, backlog) END AS slope,
    CASE WHEN count(DISTINCT backlog) > 1 AND count(DISTINCT latency) > 1
        THEN regr_r2(latency, backlog) END AS r_squared
FROM observed
WHERE latency BETWEEN 0 AND 600
