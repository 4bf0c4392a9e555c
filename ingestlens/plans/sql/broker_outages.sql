WITH failures AS (
    SELECT *, lag(arrived_at) OVER (ORDER BY arrived_at) AS previous_at
    FROM judged_requests
    WHERE broker_ok IS NOT TRUE
),
labelled AS (
    SELECT *,
        max(if(arrived_at <= previous_at + INTERVAL 10 SECOND, NULL, arrived_at))
            OVER (ORDER BY arrived_at) AS started_at
    FROM failures
)
SELECT started_at, max(arrived_at) AS ended_at, count(*) AS requests,
    count(DISTINCT worker_id) AS workers, coalesce(sum(record_count), 0)::BIGINT AS record_count
FROM labelled
GROUP BY started_at
