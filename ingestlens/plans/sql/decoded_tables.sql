-- The captured tables, decoded. Columns that end in _us are microseconds.
WITH ready_shards AS (
    SELECT * FROM shard_files
    WHERE starts_with(file_name, 'part-')
        AND folder IN (SELECT folder FROM shard_files WHERE file_name = '_SUCCESS')
),
ready_lines AS (
    SELECT shard_lines.*, modified_at, CASE WHEN json_valid(line) THEN line END AS doc
    FROM shard_lines JOIN ready_shards USING (file_id)
    WHERE readable
),
shard_records AS (
    SELECT *,
        CASE WHEN json_type(doc, '$.email') = 'VARCHAR' THEN doc ->> '$.email' END AS email,
        CASE WHEN json_type(doc, '$.password') = 'VARCHAR' THEN doc ->> '$.password' END AS password
    FROM ready_lines
    WHERE json_type(doc) = 'OBJECT'
),
request_arrays AS (
    SELECT *, CASE WHEN json_type(CASE WHEN json_valid(body) THEN body END) = 'ARRAY' THEN body END AS items
    FROM gateway_requests
),
judged_requests AS (
    SELECT *,
        json_array_length(items)::BIGINT AS record_count,
        epoch_us(finished_at) - epoch_us(arrived_at) AS response_us,
        CASE
            WHEN content_length > 52428800 OR strlen(body) > 52428800 THEN 413
            WHEN items IS NULL THEN 400
            WHEN broker_ok THEN 200
            ELSE 500
        END AS status
    FROM request_arrays
),
request_records AS (
    SELECT request_id, worker_id, arrived_at, status,
        unnest(range(record_count))::INTEGER AS pos,
        coalesce(unnest(json_extract(items, '$[*]'))::VARCHAR, 'null') AS doc
    FROM judged_requests
),
message_objects AS (
    SELECT *, CASE WHEN json_type(CASE WHEN json_valid(text) THEN text END) = 'OBJECT' THEN text END AS doc
    FROM (SELECT *, try(decode(value)) AS text FROM user_messages)
),
sent_users AS (
    SELECT *,
        coalesce(octet_length(value), 0) AS value_bytes,
        doc ->> '$.name' AS name,
        CASE WHEN json_type(doc, '$.age') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(doc ->> '$.age' AS INTEGER) END AS age,
        doc ->> '$.email' AS email,
        doc ->> '$.password' AS password,
        doc ->> '$.city' AS city,
        CASE
            WHEN json_type(doc, '$.sent_at') IN ('BIGINT', 'UBIGINT')
                THEN try(to_timestamp(stamp::BIGINT))
            WHEN regexp_full_match(stamp, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?')
                THEN try_cast(stamp || 'Z' AS TIMESTAMPTZ)
            WHEN regexp_full_match(stamp, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-][\d:]+)')
                THEN try_cast(stamp AS TIMESTAMPTZ)
        END AS sent_at,
        make_timestamptz((epoch_us(appended_at) // 2000000 + 1) * 2000000) AS created_at
    FROM (SELECT *, doc ->> '$.sent_at' AS stamp FROM message_objects)
),
report_objects AS (
    SELECT *, CASE WHEN json_valid(text) THEN text END AS doc
    FROM (SELECT *, try(decode(value)) AS text FROM metric_messages)
),
-- As JSON text a string keeps its quotes, so only numbers survive these casts.
reports AS (
    SELECT batch_id, arrived_at,
        try_cast((doc -> '$.count')::VARCHAR AS BIGINT) AS record_count,
        try_cast((doc -> '$.min_latency')::VARCHAR AS DOUBLE) AS min_latency,
        try_cast((doc -> '$.max_latency')::VARCHAR AS DOUBLE) AS max_latency,
        try_cast((doc -> '$.avg_latency')::VARCHAR AS DOUBLE) AS avg_latency,
        try_cast((doc -> '$.throughput')::VARCHAR AS DOUBLE) AS throughput
    FROM report_objects
    WHERE json_type(doc, '$.count') IN ('BIGINT', 'UBIGINT') AND record_count IS NOT NULL
),
first_reports AS (
    SELECT * FROM reports QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY arrived_at) = 1
),
timed_documents AS (
    SELECT *,
        epoch_us(created_at) - epoch_us(sent_at) AS latency_us,
        time_bucket(INTERVAL 1 HOUR, created_at) AS hour_start,
        timezone('UTC', created_at)::DATE AS stored_on
    FROM stored_users
)
