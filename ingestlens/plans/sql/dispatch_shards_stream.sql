SELECT file_id,
    count(*) FILTER (json_type(doc) = 'OBJECT') AS accepted_lines,
    count(*) - accepted_lines AS rejected_lines,
    (accepted_lines + 499) // 500 AS envelopes
FROM ready_lines
GROUP BY file_id
