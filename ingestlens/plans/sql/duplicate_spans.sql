WITH repeated AS (
    SELECT count(*) AS copies, epoch_us(max(appended_at)) - epoch_us(min(appended_at)) AS span_us
    FROM sent_users
    WHERE sent_at IS NOT NULL
    GROUP BY name, age, email, password, city, sent_at
    HAVING count(*) > 1
),
bucketed AS (
    SELECT copies,
        (SELECT min(10 ** exponent)::BIGINT FROM range(13) t(exponent) WHERE 10 ** exponent > span_us / 1e6) AS below_seconds
    FROM repeated
)
SELECT below_seconds, count(*) AS records, sum(copies - 1)::BIGINT AS extra_copies
FROM bucketed
GROUP BY below_seconds
