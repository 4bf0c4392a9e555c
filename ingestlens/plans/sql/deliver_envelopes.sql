SELECT request_id, strlen(body) AS sent_bytes,
    CASE WHEN NOT broker_ok THEN 500 WHEN broker_ok THEN if(items IS NULL, 400, 200) END AS status,
    CASE
        WHEN status IS NULL THEN 'Request failed: connection lost'
        WHEN status <> 200 THEN 'HTTP Error: ' || status
    END AS error
FROM request_arrays
WHERE body IS NOT NULL
