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
SELECT row_number() OVER (ORDER BY tick_start DESC, arrived_at, notice_id, pos)::INTEGER AS line_no,
    tick_start, notice_id,
    format('[{}] {} {} ({} yo) ingested.',
        strftime(timezone('UTC', tick_start) + INTERVAL 250 MILLISECOND, '%H:%M:%S'),
        upper(coalesce(person.city, 'null')),
        coalesce(person.name, 'null'),
        coalesce(person.age::VARCHAR, 'null')) AS line
FROM kept
QUALIFY line_no <= 50
