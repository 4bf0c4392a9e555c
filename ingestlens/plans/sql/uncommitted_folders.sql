SELECT folder, count(DISTINCT file_id) AS shards, count(line_no) AS line_count,
    max(modified_at) AS last_modified_at
FROM shard_files LEFT JOIN shard_lines USING (file_id)
WHERE starts_with(file_name, 'part-') AND file_id NOT IN (SELECT file_id FROM ready_shards)
GROUP BY folder
