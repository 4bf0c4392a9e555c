SELECT doc ->> '$.name' AS name,
    CASE WHEN json_type(doc, '$.age') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(doc ->> '$.age' AS INTEGER) END AS age,
    doc ->> '$.email' AS email, doc ->> '$.password' AS password, doc ->> '$.city' AS city,
    modified_at AS sent_at,
    make_timestamptz((epoch_us(modified_at) // 2000000 + 1) * 2000000) AS created_at
FROM shard_records
