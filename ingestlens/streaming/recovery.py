"""Backlog recovery for a consumer that was paused."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ingestlens import defaults
from ingestlens.operators.metrics import decode_valid_reports
from ingestlens.operators.ordered import (
    RunningAggregate,
    position_block,
    with_running_aggregates,
)
from ingestlens.sources.queue import PagedQueue
from ingestlens.sources.stores import Store
from ingestlens.sources.topics import Topic
from ingestlens.streaming.consumer import Consumer


def drain_backlog(
    backlog: DataFrame,
    store: Store,
    metrics_topic: Topic,
    state_dir: str,
    batch_size: int = defaults.BATCH_CAP,
    interval: timedelta = defaults.INTERVAL,
    clock: Column | None = None,
) -> None:
    """Consume pending messages strictly oldest first, in full micro-batches of `batch_size`.

    Consumed messages are tracked in `state_dir` by partition and offset. A later call first
    completes any interrupted run, then drains the messages added to `backlog` since.
    """
    if batch_size < 1:
        raise ValueError(
            f"a micro-batch must admit at least one message, not {batch_size}"
        )
    spark = backlog.sparkSession
    queue = PagedQueue(f"{state_dir}/queue")
    consumer = Consumer(
        queue,
        store,
        metrics_topic,
        f"{state_dir}/checkpoint",
        clock,
        interval,
        batch_size,
    )
    if previous_batch_size := queue.page_size(spark):
        replace(consumer, cap=previous_batch_size).catch_up(spark)
    if queue.add_new(backlog, batch_size):
        consumer.catch_up(spark)


def get_drain_progress(metric_messages: DataFrame, backlog_size: int) -> DataFrame:
    """Return the reported metrics and remaining lag for each micro-batch of a backlog drain."""
    batches = with_running_aggregates(
        decode_valid_reports(metric_messages, "batch_id", "oldest_at", "newest_at"),
        order=["batch_id"],
        block=position_block("batch_id"),
        drained=RunningAggregate(F.sum, "record_count"),
    )
    return batches.select(
        col("batch_id").alias("batch_no"),
        "record_count",
        "oldest_at",
        "newest_at",
        "throughput",
        (backlog_size - col("drained")).alias("lag_after"),
    )
