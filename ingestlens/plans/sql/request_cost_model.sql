WITH fits AS (
    SELECT worker_id, count(*) AS examples, count(DISTINCT record_count) > 1 AS has_fit,
        CASE WHEN has_fit THEN regr_intercept(response_us / 1000, record_count) END AS fixed,
        CASE WHEN has_fit THEN regr_slope(response_us / 1000, record_count) END AS per_record,
        fixed + 500 * per_record AS predicted
    FROM judged_requests
    WHERE status = 200 AND response_us >= 0
    GROUP BY worker_id
)
SELECT worker_id, examples,
    if(abs(fixed) < 1e-9, 0, fixed) AS fixed_ms,
    if(abs(per_record) < 1e-9, 0, per_record) AS per_record_ms,
    if(abs(predicted) < 1e-9, 0, predicted) AS predicted_ms
FROM fits
