WITH resent AS (
    SELECT file_id, line_no, email
    FROM shard_records ANTI JOIN stored_users USING (email, password)
    WHERE email IS NOT NULL AND password IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY email, password ORDER BY file_id, line_no) = 1
)
SELECT *,
    (row_number() OVER in_shard - 1) // 500 AS chunk_no,
    ((row_number() OVER in_shard - 1) % 500)::INTEGER AS pos
FROM resent
WINDOW in_shard AS (PARTITION BY file_id ORDER BY line_no)
