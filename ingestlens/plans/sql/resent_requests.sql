SELECT request_id,
    first_value(request_id) OVER attempts AS first_request_id,
    row_number() OVER attempts AS attempt_no,
    record_count,
    (epoch_us(arrived_at) - epoch_us(first_value(arrived_at) OVER attempts)) / 1e6 AS delay_seconds
FROM judged_requests
WHERE record_count > 0
WINDOW attempts AS (PARTITION BY body ORDER BY arrived_at, request_id)
QUALIFY attempt_no > 1
