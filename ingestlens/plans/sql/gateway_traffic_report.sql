SELECT worker_id, time_bucket(INTERVAL 1 HOUR, arrived_at) AS hour_start,
    count(*) FILTER (status = 200) AS accepted,
    count(*) FILTER (status = 413) AS too_large,
    count(*) FILTER (status = 400) AS not_array,
    count(*) FILTER (status = 500) AS failed,
    sum(if(status = 200, record_count, 0))::BIGINT AS published_records,
    sum(if(status = 500, record_count, 0))::BIGINT AS lost_records,
    avg(response_us) / 1000 AS avg_response_ms
FROM judged_requests
GROUP BY ALL
