WITH placed AS (
    SELECT file_id, strlen(line) AS bytes, unnest([100, 500, 2000, 10000]) AS envelope_size,
        row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 1 AS place
    FROM shard_records
),
packed AS (
    SELECT envelope_size, count(*) AS records, sum(bytes)::BIGINT AS bytes
    FROM placed
    GROUP BY envelope_size, file_id, place // envelope_size
)
SELECT envelope_size, count(*) AS envelopes,
    count(*) FILTER (records = envelope_size) AS full_envelopes,
    avg(records) AS avg_records, max(bytes) AS largest_bytes
FROM packed
GROUP BY envelope_size
