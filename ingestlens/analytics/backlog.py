"""Backlog analysis for the queue between the gateway and the consumer.

`notices` describe enqueued records. `batches`, the first report per batch_id, describe dequeued
records.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, shiftright, struct, when

from ingestlens import defaults
from ingestlens.functions.times import (
    micros_between,
    seconds_between,
    duration_to_micros,
)
from ingestlens.operators.dashboard import aggregate_arrivals
from ingestlens.operators.ordered import (
    RunningAggregate,
    accumulate_over_windows,
    asof_join_forward,
    with_running_aggregates,
)
from ingestlens.operators.reuse import materialize

# Queue positions are distinct, so a block of this many bits holds a few million rows at most.
_QUEUE_BLOCK_BITS = 20


def find_high_lag_periods(
    notices: DataFrame,
    batches: DataFrame,
    threshold: int = defaults.LAG_THRESHOLD,
    tick: timedelta = defaults.TICK,
) -> DataFrame:
    """Find periods of consecutive ticks with lag above `threshold`, with peak and recovery time.

    ended_at is the first tick after the period. Both ended_at and recovery_seconds are null for
    an ongoing period.
    """
    lag_deltas = aggregate_arrivals(notices, batches, tick).select(
        "at", (col("ingested") - col("stored")).alias("growth")
    )
    lags = accumulate_over_windows(
        lag_deltas, tick, lag=RunningAggregate(F.sum, "growth")
    )
    is_high = col("lag") > threshold
    was_high = col("lag") - col("growth") > threshold
    period_ticks = accumulate_over_windows(
        materialize(lags.filter(is_high | was_high)),
        tick,
        started_at=RunningAggregate(F.max, when(~was_high, col("at"))),
    )
    return (
        period_ticks.groupBy("started_at")
        .agg(
            F.max(when(~is_high, col("at"))).alias("ended_at"),
            F.max("lag").alias("peak_lag"),
            min_by("at", struct(-col("lag"), "at")).alias("peak_at"),
        )
        .withColumn("recovery_seconds", seconds_between("peak_at", "ended_at"))
    )


def find_consumer_stalls(
    notices: DataFrame, batches: DataFrame, max_wait: timedelta = timedelta(seconds=10)
) -> DataFrame:
    """Find stalls where records waited longer than `max_wait` for the next consumer report.

    resumed_at and stall_seconds are null if no report followed. A gap with no waiting records is
    idle time, not a stall.
    """
    arrivals = (
        _filter_non_empty(notices)
        .groupBy("arrived_at")
        .agg(count("*").alias("notices"), F.sum("record_count").alias("record_count"))
    )
    report_times = batches.select("arrived_at").distinct()
    wait_micros = micros_between("waiting_since", "resumed_at")
    return (
        asof_join_forward(arrivals, report_times, on="arrived_at", strictly=True)
        .groupBy(col("next.arrived_at").alias("resumed_at"))
        .agg(
            F.min("arrived_at").alias("waiting_since"),
            F.sum("notices").alias("notices"),
            F.sum("record_count").alias("record_count"),
        )
        .filter(wait_micros.isNull() | (wait_micros > duration_to_micros(max_wait)))
        .select(
            "waiting_since",
            "resumed_at",
            seconds_between("waiting_since", "resumed_at").alias("stall_seconds"),
            "notices",
            "record_count",
        )
    )


def compute_queue_wait_times(notices: DataFrame, batches: DataFrame) -> DataFrame:
    """Compute each request's queue wait time, assuming FIFO order.

    `queue_end` is the cumulative ingested count including the request. The request completes with
    the first batch whose cumulative stored count reaches it. batch_id and wait_seconds are null
    for pending requests.
    """
    running_total = RunningAggregate(F.sum, "record_count")
    enqueued = with_running_aggregates(
        _filter_non_empty(notices).select("notice_id", "arrived_at", "record_count"),
        order=["arrived_at", "notice_id"],
        queue_end=running_total,
    )
    dequeued = with_running_aggregates(
        _filter_non_empty(batches).select("batch_id", "arrived_at", "record_count"),
        order=["arrived_at", "batch_id"],
        queue_end=running_total,
    )
    block = shiftright("queue_end", _QUEUE_BLOCK_BITS)
    matched = asof_join_forward(
        enqueued, dequeued, on="queue_end", strictly=False, block=block, sparse=True
    )
    return matched.select(
        "notice_id",
        "queue_end",
        "next.batch_id",
        seconds_between("arrived_at", "next.arrived_at").alias("wait_seconds"),
    )


def _filter_non_empty(df: DataFrame) -> DataFrame:
    return df.filter(col("record_count") > 0)
