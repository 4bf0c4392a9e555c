WITH traced AS (
    SELECT file_id, email IS NOT NULL AND password IS NOT NULL AS is_traceable,
        (SELECT count(*) FROM stored_users s WHERE s.email = r.email AND s.password = r.password)
            AS copies
    FROM shard_records r
)
SELECT file_id, count(*) AS accepted_lines,
    count(*) FILTER (NOT is_traceable) AS untraceable,
    count(*) FILTER (is_traceable AND copies = 0) AS lost,
    count(*) FILTER (copies = 1) AS stored_once,
    count(*) FILTER (copies > 1) AS duplicated
FROM traced
GROUP BY file_id
