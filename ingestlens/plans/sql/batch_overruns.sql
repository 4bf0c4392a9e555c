WITH timed AS (
    SELECT time_bucket(INTERVAL 1 HOUR, min(started_at)) AS hour_start,
        CASE WHEN bool_and(committed_at IS NOT NULL)
            THEN epoch_us(max(committed_at)) - epoch_us(min(started_at)) END AS took_us
    FROM consumer_offsets
    GROUP BY batch_id
)
SELECT hour_start, count(*) AS batches,
    count(*) FILTER (took_us IS NULL) AS unfinished,
    count(*) FILTER (took_us > 2000000) AS overruns,
    avg(took_us) / 1e6 AS avg_seconds, max(took_us) / 1e6 AS max_seconds
FROM timed
GROUP BY hour_start
