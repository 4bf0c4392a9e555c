-- The spacing and key order of a body are open, so compare bodies as parsed JSON.
WITH stamped AS (
    SELECT *,
        (row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 1) // 500 AS chunk_no,
        strftime(timezone('UTC', modified_at), '%Y-%m-%d %H:%M:%S.%f') AS sent_at
    FROM shard_records
)
SELECT file_id, chunk_no, count(*) AS record_count,
    min(line_no) AS first_line_no, max(line_no) AS last_line_no, sent_at,
    '[' || string_agg(json_merge_patch(doc, json_object('sent_at', sent_at)), ',' ORDER BY line_no)
        || ']' AS body
FROM stamped
GROUP BY file_id, chunk_no, sent_at
