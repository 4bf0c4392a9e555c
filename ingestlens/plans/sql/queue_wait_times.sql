WITH entered AS (
    SELECT *, sum(record_count) OVER (ORDER BY arrived_at, notice_id)::BIGINT AS queue_end
    FROM ingest_notices
    WHERE record_count > 0
),
taken AS (
    SELECT *, sum(record_count) OVER (ORDER BY arrived_at, batch_id)::BIGINT AS reach
    FROM first_reports
    WHERE record_count > 0
)
SELECT notice_id, queue_end, batch_id,
    (epoch_us(taken.arrived_at) - epoch_us(entered.arrived_at)) / 1e6 AS wait_seconds
FROM entered ASOF LEFT JOIN taken ON queue_end <= reach
