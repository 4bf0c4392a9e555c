SELECT time_bucket(INTERVAL 10 SECOND, sent_at) - to_seconds(10 * steps_back) AS window_start,
    count(*) AS record_count, count(*) / 60 AS records_per_second,
    count(*) FILTER (appended_at > sent_at + INTERVAL 60 SECOND) AS late_records
FROM (SELECT sent_at, appended_at, unnest(range(6)) AS steps_back FROM sent_users)
WHERE sent_at IS NOT NULL
GROUP BY window_start
