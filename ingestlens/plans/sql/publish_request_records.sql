-- The spacing and key order of a value are open, so compare values as parsed JSON.
SELECT request_id, pos,
    CASE
        WHEN json_type(doc) = 'VARCHAR' THEN 'string'
        WHEN json_type(doc) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(json_type(doc))
    END AS json_kind,
    CASE WHEN json_type(doc, '$.email') = 'VARCHAR' THEN doc ->> '$.email' END AS email,
    doc AS value
FROM request_records
WHERE status = 200
