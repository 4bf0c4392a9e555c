WITH bounds AS (
    SELECT if(power = 0, 0, 1::BIGINT << power) AS below_seconds FROM range(42) powers(power)
),
counted AS (
    SELECT stored_on, below_seconds, count(*) AS documents
    FROM timed_documents ASOF JOIN bounds ON latency_us < below_seconds * 1000000
    GROUP BY ALL
)
SELECT *,
    sum(documents) OVER (PARTITION BY stored_on ORDER BY below_seconds)
        / sum(documents) OVER (PARTITION BY stored_on) AS cumulative_share
FROM counted
