WITH paced AS (
    SELECT *, lag(arrived_at) OVER (PARTITION BY worker_id ORDER BY arrived_at) AS previous_at
    FROM gateway_requests
),
labelled AS (
    SELECT *,
        max(if(arrived_at <= previous_at + INTERVAL 65 SECOND, NULL, arrived_at))
            OVER (PARTITION BY worker_id ORDER BY arrived_at) AS started_at
    FROM paced
)
SELECT worker_id, started_at, max(arrived_at) AS ended_at, count(*) AS requests,
    sum(coalesce(strlen(body), 0))::BIGINT AS body_bytes,
    count(*) FILTER (broker_ok IS NOT TRUE) AS broker_failures
FROM labelled
GROUP BY worker_id, started_at
