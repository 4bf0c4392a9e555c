-- All that is offered from one trigger to another must fit the batches up to the last deadline.
WITH offers AS (
    SELECT timezone('UTC', arrived_at)::DATE AS arrived_on, epoch_us(arrived_at) // 2000000 AS turn,
        sum(record_count) AS offered,
        sum(sum(record_count)) OVER (PARTITION BY arrived_on ORDER BY turn) AS through
    FROM ingest_notices
    WHERE record_count > 0
    GROUP BY arrived_on, turn
),
stretches AS (
    SELECT a.arrived_on, b.turn - a.turn AS turns, max(b.through - a.through + a.offered) AS records,
        unnest([1, 5, 15, 30]) AS allowed_triggers
    FROM offers a JOIN offers b ON a.arrived_on = b.arrived_on AND a.turn <= b.turn
    GROUP BY a.arrived_on, turns
)
SELECT arrived_on, allowed_triggers,
    max((records - 1) // (turns + allowed_triggers) + 1)::BIGINT AS min_cap,
    min_cap <= 100000 AS default_suffices
FROM stretches
GROUP BY arrived_on, allowed_triggers
