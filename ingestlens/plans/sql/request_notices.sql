SELECT request_id, arrived_at, record_count,
    least(record_count, 1)::INTEGER AS sample_count,
    items ->> '$[#-1].name' AS sample_name,
    CASE WHEN json_type(items, '$[#-1].age') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(items ->> '$[#-1].age' AS INTEGER) END AS sample_age,
    items ->> '$[#-1].city' AS sample_city
FROM judged_requests
WHERE status = 200
