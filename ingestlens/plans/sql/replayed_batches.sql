SELECT batch_id, count(*) AS messages, count(DISTINCT arrived_at) AS attempts,
    min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at,
    (sum(record_count) - arg_min(record_count, arrived_at))::BIGINT AS overcount
FROM reports
GROUP BY batch_id
HAVING count(*) > 1
