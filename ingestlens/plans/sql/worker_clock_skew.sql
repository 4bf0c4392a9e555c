WITH leads AS (
    SELECT worker_id,
        epoch_us(CASE
            WHEN json_type(doc, '$.sent_at') IN ('BIGINT', 'UBIGINT')
                THEN try(to_timestamp(stamp::BIGINT))
            WHEN regexp_full_match(stamp, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?')
                THEN try_cast(stamp || 'Z' AS TIMESTAMPTZ)
            WHEN regexp_full_match(stamp, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-][\d:]+)')
                THEN try_cast(stamp AS TIMESTAMPTZ)
        END) - epoch_us(arrived_at) AS lead_us
    FROM (SELECT *, doc ->> '$.sent_at' AS stamp FROM request_records)
)
SELECT worker_id, count(*) AS record_count, count(*) FILTER (lead_us > 0) AS future_records,
    list(lead_us ORDER BY lead_us)[(count(*) + 1) // 2] / 1e6 AS median_lead,
    round(median_lead / 900)::BIGINT * 15 AS zone_minutes
FROM leads
WHERE lead_us IS NOT NULL
GROUP BY worker_id
