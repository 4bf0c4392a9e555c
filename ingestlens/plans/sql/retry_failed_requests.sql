SELECT request_id, 200 AS status, record_count
FROM judged_requests AS failed
WHERE failed.status = 500 AND record_count > 0
    AND body NOT IN (SELECT body FROM judged_requests WHERE judged_requests.status = 200)
QUALIFY row_number() OVER (PARTITION BY body ORDER BY arrived_at, request_id) = 1
