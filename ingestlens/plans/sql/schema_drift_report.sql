WITH members AS (
    SELECT appended_at, unnest(json_keys(doc)) AS field_name, unnest(json_type(doc, '$.*')) AS kind
    FROM message_objects
)
SELECT field_name,
    CASE
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind)
    END AS json_kind,
    count(*) AS messages, min(appended_at) AS first_seen_at, max(appended_at) AS last_seen_at,
    field_name IN ('name', 'age', 'email', 'password', 'city', 'sent_at') AS in_schema
FROM members
GROUP BY field_name, json_kind
