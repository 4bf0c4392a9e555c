SELECT file_id, folder, file_name, readable,
    row_number() OVER (PARTITION BY folder ORDER BY file_name, file_id) AS ordinal,
    (SELECT count(*) FROM shard_lines l WHERE l.file_id = s.file_id) AS line_count
FROM ready_shards s
