SELECT batch_id, record_count, throughput AS reported_throughput,
    (epoch_us(arrived_at) - epoch_us(lag(arrived_at) OVER (ORDER BY arrived_at, batch_id))) / 1e6
        AS elapsed_seconds,
    record_count / nullif(elapsed_seconds, 0) AS measured_throughput
FROM first_reports
