SELECT request_id, status,
    CASE status WHEN 200 THEN 'Batch OK' END AS message,
    CASE status WHEN 200 THEN record_count END AS record_count,
    CASE status
        WHEN 400 THEN 'Data must be an array.'
        WHEN 413 THEN 'request entity too large'
        WHEN 500 THEN 'Kafka error'
    END AS error
FROM judged_requests
