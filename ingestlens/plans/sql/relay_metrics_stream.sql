SELECT batch_id, arrived_at, record_count, min_latency, max_latency, avg_latency, throughput
FROM reports
