SELECT batch_id, min(created_at) AS batch_time, count(*) AS record_count,
    min(latency_us) / 1e6 AS min_latency, max(latency_us) / 1e6 AS max_latency,
    avg(latency_us) / 1e6 AS avg_latency, count(*) / 2 AS throughput
FROM timed_documents
GROUP BY batch_id
