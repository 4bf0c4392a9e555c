WITH sampled AS (
    SELECT time_bucket(INTERVAL 250 MILLISECOND, arrived_at) AS tick_start, arrived_at, notice_id,
        generate_subscripts(samples, 1) AS pos, unnest(samples) AS person
    FROM ingest_notices
),
kept AS (
    SELECT * FROM sampled
    QUALIFY row_number()
        OVER (PARTITION BY tick_start ORDER BY arrived_at DESC, notice_id DESC, pos DESC) <= 20
)
SELECT tick_start,
    row_number() OVER (PARTITION BY tick_start ORDER BY arrived_at, notice_id, pos)::INTEGER
        AS sample_no,
    notice_id, person.name, person.age, person.city
FROM kept
