SELECT partition_id, msg_offset,
    CASE
        WHEN value IS NULL OR regexp_full_match(text, '[ \t\r\n]*') THEN 'empty'
        WHEN doc IS NULL THEN 'not_object'
        WHEN json_type(doc, '$.age') <> 'NULL' AND age IS NULL THEN 'bad_age'
        WHEN json_type(doc, '$.sent_at') <> 'NULL' AND sent_at IS NULL THEN 'bad_sent_at'
    END AS reason,
    value_bytes
FROM sent_users
WHERE reason IS NOT NULL
