"""Streaming queries that track producer traffic: send rates and worker sessions."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, window
from pyspark.sql.streaming import StreamingQuery

from ingestlens import defaults
from ingestlens.functions.columns import byte_size
from ingestlens.functions.times import (
    MINUTE,
    micros_between,
    duration_to_micros,
    format_duration,
)
from ingestlens.operators.gateway import broker_failed
from ingestlens.operators.records import decode_messages
from ingestlens.operators.sessions import aggregate_session_slots, with_session_start
from ingestlens.sources.outputs import VersionedTable
from ingestlens.streaming.runner import start_upsert_stream

_SESSION_SUMS = ("requests", "body_bytes", "broker_failures")


@dataclass(frozen=True)
class SendRate:
    """Counts records per sliding window of send time.

    A record is late if it was appended more than `late_after` after it was sent. Producer clocks
    can be skewed by hours, so there is no watermark: late records still update their windows.
    """

    folder: str
    length: timedelta = MINUTE
    slide: timedelta = timedelta(seconds=10)
    late_after: timedelta = MINUTE

    def start(
        self, messages: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        window_duration = format_duration(self.length)
        slide_duration = format_duration(self.slide)
        is_late = micros_between("sent_at", "appended_at") > duration_to_micros(
            self.late_after
        )
        windows = (
            decode_messages(messages, "sent_at")
            .groupBy(
                window("sent_at", window_duration, slide_duration)["start"].alias(
                    "window_start"
                )
            )
            .agg(
                count("*").alias("record_count"),
                (count("*") / self.length.total_seconds()).alias("records_per_second"),
                count_if(is_late).alias("late_records"),
            )
        )
        return start_upsert_stream(windows, self._table(), every)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._table().read(spark)

    def _table(self) -> VersionedTable:
        return VersionedTable(
            self.folder,
            "window_start timestamp, record_count bigint, records_per_second double, "
            "late_records bigint",
            ["window_start"],
        )


@dataclass(frozen=True)
class WorkerSessions:
    """Sessionizes each worker's requests, splitting on inactivity longer than `gap`.

    The stream aggregates per worker and time slot, and slots are merged into sessions on read. This
    lets a late request still merge two sessions, and spreads a busy worker's load across tasks.
    """

    folder: str
    gap: timedelta = defaults.KEEP_ALIVE

    def start(
        self, requests: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        slots = aggregate_session_slots(
            requests,
            ["worker_id"],
            "arrived_at",
            self.gap,
            count("*").alias("requests"),
            F.sum(byte_size("body")).alias("body_bytes"),
            count_if(broker_failed()).alias("broker_failures"),
        )
        return start_upsert_stream(slots, self._table(), every, large_state=True)

    def read(self, spark: SparkSession) -> DataFrame:
        return (
            with_session_start(self._table().read(spark), ["worker_id"], self.gap)
            .groupBy("worker_id", "started_at")
            .agg(
                F.max("last_at").alias("ended_at"),
                *(F.sum(name).alias(name) for name in _SESSION_SUMS),
            )
        )

    def _table(self) -> VersionedTable:
        sum_fields = ", ".join(f"{name} bigint" for name in _SESSION_SUMS)
        schema = f"worker_id bigint, slot bigint, first_at timestamp, last_at timestamp, {sum_fields}"
        return VersionedTable(self.folder, schema, ["worker_id", "slot"])
