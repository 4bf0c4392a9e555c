WITH sorted AS (
    SELECT hour_start, count(*) AS documents, count(latency_us) AS measured,
        list(latency_us / 1e6 ORDER BY latency_us NULLS LAST) AS latencies
    FROM timed_documents
    GROUP BY hour_start
)
SELECT hour_start, documents, measured,
    latencies[(50 * measured + 99) // 100] AS p50,
    latencies[(95 * measured + 99) // 100] AS p95,
    latencies[(99 * measured + 99) // 100] AS p99
FROM sorted
