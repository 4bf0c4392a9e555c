SELECT file_id, line_no, line,
    CASE
        WHEN regexp_full_match(line, '[ \t\r\n]*') THEN 'blank'
        WHEN doc IS NOT NULL THEN 'not_object'
        ELSE 'not_json'
    END AS reason
FROM ready_lines
WHERE json_type(doc) IS DISTINCT FROM 'OBJECT'
