WITH flights AS (
    SELECT * FROM gateway_requests WHERE finished_at > arrived_at
),
steps AS (
    SELECT worker_id, arrived_at AS instant, 1 AS step FROM flights
    UNION ALL
    SELECT worker_id, finished_at, -1 FROM flights
),
levels AS (
    SELECT *, sum(step) OVER in_time AS in_flight,
        epoch_us(lead(instant) OVER in_time) - epoch_us(instant) AS lasts_us
    FROM steps
    WINDOW in_time AS (PARTITION BY worker_id ORDER BY instant)
)
SELECT worker_id, count(*) // 2 AS requests, max(in_flight)::BIGINT AS peak_in_flight,
    first(instant ORDER BY in_flight DESC, instant) AS peak_at,
    sum(if(in_flight > 10, lasts_us, 0)) / 1e6 AS seconds_over_limit
FROM levels
GROUP BY worker_id
