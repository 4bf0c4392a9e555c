SELECT min(n.arrived_at) AS waiting_since, b.arrived_at AS resumed_at,
    (epoch_us(resumed_at) - epoch_us(waiting_since)) / 1e6 AS stall_seconds,
    count(*) AS notices, sum(n.record_count)::BIGINT AS record_count
FROM ingest_notices n ASOF LEFT JOIN first_reports b ON n.arrived_at < b.arrived_at
WHERE n.record_count > 0
GROUP BY b.arrived_at
HAVING stall_seconds IS NULL OR stall_seconds > 10
