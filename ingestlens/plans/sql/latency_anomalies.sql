WITH compared AS (
    SELECT batch_id, length(record_count::VARCHAR)::INTEGER AS size_class, avg_latency,
        quantile_disc(avg_latency, 0.5) OVER (PARTITION BY size_class) AS usual_latency
    FROM first_reports
    WHERE record_count > 0 AND avg_latency IS NOT NULL
)
SELECT *,
    0.6745 * (avg_latency - usual_latency) / nullif(
        quantile_disc(abs(avg_latency - usual_latency), 0.5) OVER (PARTITION BY size_class), 0
    ) AS score
FROM compared
QUALIFY abs(score) > 3.5
