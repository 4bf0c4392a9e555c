SELECT grain, timezone('UTC', date_trunc(grain, timezone('UTC', arrived_at))) AS period_start,
    count(*) AS batches, sum(record_count)::BIGINT AS record_count,
    min(min_latency) AS min_latency, max(max_latency) AS max_latency,
    sum(avg_latency * weight) / sum(weight) AS avg_latency, max(throughput) AS peak_throughput
FROM (
    SELECT *, unnest(['minute', 'hour', 'day']) AS grain,
        CASE WHEN avg_latency IS NOT NULL AND record_count > 0 THEN record_count END AS weight
    FROM first_reports
)
GROUP BY grain, period_start
