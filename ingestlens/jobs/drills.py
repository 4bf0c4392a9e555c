"""Fault injection drills that replay traffic to test recovery from pauses, crashes and outages."""

import threading
import time
import uuid
from dataclasses import dataclass, field, replace
from datetime import timedelta
from functools import reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, unix_micros, when

from ingestlens import defaults
from ingestlens.functions.columns import or_zero
from ingestlens.functions.times import MINUTE, epoch_seconds, window_start
from ingestlens.jobs.gateway import Gateway
from ingestlens.operators.metrics import decode_valid_reports
from ingestlens.operators.ordered import (
    RunningAggregate,
    position_block,
    with_running_aggregates,
)
from ingestlens.schemas import DOCUMENT_SCHEMA
from ingestlens.sources.outputs import AppendOnlyLog
from ingestlens.sources.stores import file_store
from ingestlens.sources.topics import FileTopic, Topic, segment_size
from ingestlens.streaming.consumer import Consumer, replay_clock

_OUTAGE_MESSAGE = "the drill has taken the topic down"


class DrillFailed(RuntimeError):
    """Raised when a drill does not produce the expected outcome."""


@dataclass
class _FaultInjectingTopic:
    """A topic wrapper that fails every write while `is_down` is set."""

    topic: Topic
    is_down: bool = False

    def publish(self, messages: DataFrame, key: str | None = None) -> bool:
        if self.is_down:
            raise ConnectionError(_OUTAGE_MESSAGE)
        return self.topic.publish(messages, key)


@dataclass(frozen=True)
class _PausableStore(AppendOnlyLog):
    """A store whose writes block while another thread holds the `gate` lock."""

    gate: threading.Lock = field(default_factory=threading.Lock)

    def append(self, df: DataFrame, key: str | None = None) -> bool:
        with self.gate:
            return super().append(df, key)


def run_pause_drill(
    requests: DataFrame, folder: str, max_batch_size: int = defaults.DRILL_BATCH_CAP
) -> DataFrame:
    """Replay `requests` to a running consumer, pausing it while the second half arrives.

    Returns the dashboard totals and lag after each micro-batch (`phase` is `running` or `resumed`),
    plus one row at the end of the `paused` phase with a null batch_id. `elapsed_seconds` is
    measured from the start. The backlog is drained in batches of at most `max_batch_size` messages,
    and the final lag must be 0.
    """
    spark = requests.sparkSession
    topic = FileTopic(
        f"{folder}/records", segment_rows=segment_size(spark, max_batch_size)
    )
    gateway = Gateway(topic, folder)
    metrics = FileTopic(f"{folder}/metrics")
    store = _PausableStore(f"{folder}/store", DOCUMENT_SCHEMA)
    first_half, second_half = _split_by_time(requests, "arrived_at", 2)

    consumer = Consumer(
        topic, store, metrics, f"{folder}/checkpoint", cap=max_batch_size
    )
    started_at = time.time()
    query = consumer.start(spark, every=timedelta(0))
    try:
        gateway.ingest(first_half, "early")
        query.processAllAvailable()
        with store.gate:
            gateway.ingest(second_half, "late")
            stored_count = _sum_record_counts(decode_valid_reports(metrics.read(spark)))
            resumed_at = time.time()
        query.processAllAvailable()
    finally:
        query.stop()

    pre_pause_count, total_count = (
        _sum_record_counts(gateway.notices.read(spark, key)) for key in ("early", None)
    )
    reports = decode_valid_reports(metrics.read(spark), "batch_id")
    batches = with_running_aggregates(
        reports.select(
            "batch_id", "record_count", epoch_seconds("appended_at").alias("at")
        ),
        order=["batch_id"],
        block=position_block("batch_id"),
        db_count=RunningAggregate(F.sum, "record_count"),
    ).withColumn(
        "phase", when(col("db_count") <= stored_count, "running").otherwise("resumed")
    )
    pause_values = {
        "phase": "paused",
        "record_count": 0,
        "db_count": stored_count,
        "at": resumed_at,
    }
    pause_df = spark.range(1).select(
        *(lit(value).alias(name) for name, value in pause_values.items())
    )
    ingested = (
        when(col("phase") == "running", pre_pause_count)
        .otherwise(total_count)
        .cast("bigint")
    )
    return batches.unionByName(pause_df, allowMissingColumns=True).select(
        "phase",
        "batch_id",
        (col("at") - started_at).alias("elapsed_seconds"),
        "record_count",
        ingested.alias("total_ingested"),
        "db_count",
        (ingested - col("db_count")).alias("lag"),
    )


def run_outage_drill(requests: DataFrame, topic: Topic, folder: str) -> DataFrame:
    """Replay `requests` through a gateway with `topic` down for the middle third of the time range.

    Returns each request's response, its `in_outage` flag and the `noticed_count` from its notice.
    Raises `DrillFailed` if the number of new topic messages differs from the notice counts.
    """
    spark = requests.sparkSession
    faulty_topic = _FaultInjectingTopic(topic)
    gateway = Gateway(faulty_topic, folder)
    responses = []
    baseline_diff = topic.read(spark).count() - _sum_record_counts(
        gateway.notices.read(spark)
    )
    # Override the recorded broker status so the gateway detects the outage through failed writes.
    batches = _split_by_time(
        requests.withColumn("broker_ok", lit(True)), "arrived_at", 3
    )
    for batch, is_down in zip(batches, (False, True, False)):
        faulty_topic.is_down, key = is_down, uuid.uuid4().hex
        gateway.ingest(batch, key)
        acks = gateway.acknowledgements.read(spark, key)
        responses.append(acks.withColumn("in_outage", lit(is_down)))

    notices = gateway.notices.read(spark)
    if (
        count_diff := topic.read(spark).count()
        - _sum_record_counts(notices)
        - baseline_diff
    ):
        raise DrillFailed(
            f"the topic gained {count_diff:+} messages beyond those that were noticed"
        )
    notice_counts = notices.select("notice_id", "record_count").toDF(
        "request_id", "noticed_count"
    )
    outcomes = reduce(DataFrame.union, responses).join(
        notice_counts, "request_id", "left"
    )
    return outcomes.select(
        "request_id", "in_outage", "status", "error", "noticed_count"
    )


def run_recovery_drill(
    messages: DataFrame, folder: str, max_batch_size: int = defaults.BATCH_CAP
) -> DataFrame:
    """Replay `messages` through a consumer that stops once and crashes once, and audit its output.

    The first half of the messages is consumed, and the rest arrives while the consumer is stopped.
    The restarted consumer crashes after storing its next micro-batch but before reporting it, and
    is restarted again. Returns the result of `audit_outputs`, and raises `DrillFailed` if the
    expected crash did not occur.
    """
    spark = messages.sparkSession
    topic = FileTopic(
        f"{folder}/records", segment_rows=segment_size(spark, max_batch_size)
    )
    store = file_store(f"{folder}/store")
    metrics = FileTopic(f"{folder}/metrics")
    checkpoint = f"{folder}/checkpoint"
    consumer = Consumer(
        topic,
        store,
        metrics,
        checkpoint,
        replay_clock(),
        cap=max_batch_size,
        report_per_time=True,
    )
    first_half, second_half = _split_by_time(
        messages.select("appended_at", "value"), "appended_at", 2
    )

    topic.publish(first_half, "early")
    consumer.catch_up(spark)
    topic.publish(second_half, "late")
    try:
        replace(consumer, metrics=_FaultInjectingTopic(metrics, is_down=True)).catch_up(
            spark
        )
    except StreamingQueryException as exc:
        if _OUTAGE_MESSAGE not in str(exc):
            raise
    else:
        if not second_half.isEmpty():
            raise DrillFailed("the consumer never crashed, so its recovery is unproven")
    consumer.catch_up(spark)
    return audit_outputs(store.read(spark), metrics.read(spark))


def audit_outputs(documents: DataFrame, metric_messages: DataFrame) -> DataFrame:
    """Reconcile a consumer's stored documents with its reported `published_count`, per minute."""
    combined = documents.select("created_at", "sent_at").unionByName(
        decode_valid_reports(metric_messages, "batch_time").select(
            col("batch_time").alias("created_at"), "record_count"
        ),
        allowMissingColumns=True,
    )
    return combined.groupBy(
        window_start("created_at", MINUTE).alias("minute_start")
    ).agg(
        count_if(col("record_count").isNull()).alias("documents"),
        count("sent_at").alias("stamped"),
        F.min("sent_at").alias("first_sent_at"),
        F.max("sent_at").alias("last_sent_at"),
        or_zero(F.sum("record_count")).alias("published_count"),
    )


def _sum_record_counts(df: DataFrame) -> int:
    return df.agg(or_zero(F.sum("record_count"))).first()[0]


def _split_by_time(
    df: DataFrame, timestamp_col: str, num_splits: int
) -> list[DataFrame]:
    """Split `df` into equal-length time intervals. The last interval includes its upper bound."""
    micros = unix_micros(timestamp_col)
    start, end = df.select(or_zero(F.min(micros)), or_zero(F.max(micros))).first()
    boundary_flags = (
        (micros - start) * num_splits >= (end - start) * n for n in range(1, num_splits)
    )
    split_index = sum(flag.cast("int") for flag in boundary_flags)
    return [df.filter(split_index == n) for n in range(num_splits)]
