SELECT hour_start,
    row_number() OVER (PARTITION BY hour_start ORDER BY latency_us DESC, doc_id)::INTEGER AS place,
    doc_id, name, batch_id, latency_us / 1e6 AS latency_seconds,
    avg(latency_us) OVER (PARTITION BY batch_id) / 1e6 AS batch_avg_latency
FROM timed_documents
WHERE sent_at IS NOT NULL
QUALIFY place <= 10
