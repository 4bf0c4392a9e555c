WITH timed AS (
    SELECT *,
        epoch_us(arrived_at) - min(epoch_us(arrived_at)) OVER () AS elapsed_us,
        max(epoch_us(arrived_at)) OVER () - min(epoch_us(arrived_at)) OVER () AS span_us
    FROM judged_requests
),
answered AS (
    SELECT request_id, record_count,
        3 * elapsed_us >= span_us AND 3 * elapsed_us < 2 * span_us AS in_outage,
        CASE WHEN status IN (400, 413) THEN status WHEN in_outage THEN 500 ELSE 200 END AS answer
    FROM timed
)
SELECT request_id, in_outage, answer AS status,
    CASE answer
        WHEN 400 THEN 'Data must be an array.'
        WHEN 413 THEN 'request entity too large'
        WHEN 500 THEN 'Kafka error'
    END AS error,
    CASE answer WHEN 200 THEN record_count END AS noticed_count
FROM answered
