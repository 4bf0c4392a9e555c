"""Streaming queries that keep the dashboard tables up to date.

None of them uses a watermark, because late rows must still be counted. State holds at most one row
per window, so it grows with elapsed time rather than with data volume.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when
from pyspark.sql.streaming import StreamingQuery

from ingestlens import defaults
from ingestlens.functions.times import format_duration
from ingestlens.operators.dashboard import GAUGES, aggregate_arrivals, build_snapshot
from ingestlens.operators.feed import build_feed_lines, explode_notice_samples
from ingestlens.operators.metrics import GAUGE_COLUMNS, decode_reports, is_valid
from ingestlens.operators.reuse import cached
from ingestlens.schemas import TABLE_SCHEMAS
from ingestlens.sources.outputs import VersionedTable, AppendOnlyLog
from ingestlens.streaming.runner import batch_key, start_upsert_stream, start_stream


@dataclass(frozen=True)
class MetricsRelay:
    """Decodes the metrics topic into a durable log and quarantines invalid messages unchanged."""

    folder: str

    def start(
        self, messages: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        checkpoint = f"{self.folder}/checkpoint"
        return start_stream(decode_reports(messages), self._relay, checkpoint, every)

    @property
    def reports(self) -> AppendOnlyLog:
        gauge_fields = ", ".join(f"{name} double" for name in GAUGE_COLUMNS)
        schema = f"batch_id bigint, arrived_at timestamp, record_count bigint, {gauge_fields}"
        return AppendOnlyLog(f"{self.folder}/reports", schema)

    @property
    def invalid(self) -> AppendOnlyLog:
        return AppendOnlyLog(f"{self.folder}/invalid", TABLE_SCHEMAS["metric_messages"])

    def _relay(self, batch_df: DataFrame, batch_id: int) -> None:
        key = batch_key(batch_df, batch_id)
        with cached(batch_df):
            self.reports.append(batch_df.filter(is_valid()).drop("value"), key)
            self.invalid.append(
                batch_df.filter(~is_valid()).drop("record_count", *GAUGE_COLUMNS), key
            )


@dataclass(frozen=True)
class LiveDashboard:
    """Maintains the single-row snapshot of totals, lag and gauges. See `build_snapshot`."""

    folder: str

    def start(
        self, notices: DataFrame, reports: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        return start_upsert_stream(
            build_snapshot(notices, reports), self._table(), every
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the latest metrics, or all zeros before the first micro-batch."""
        snapshot = self._table().read(spark)
        return snapshot.agg(
            *(
                when(count("*") == 0, 0).otherwise(F.max(name)).alias(name)
                for name in snapshot.columns
            )
        )

    def _table(self) -> VersionedTable:
        gauge_fields = ", ".join(f"{name} double" for name in GAUGES)
        return VersionedTable(
            self.folder,
            f"total_ingested bigint, db_count bigint, lag bigint, {gauge_fields}",
        )


@dataclass(frozen=True)
class LiveFeed:
    """Maintains the feed of recently ingested users.

    One extra tick of samples is retained past the last visible line, because a late sample can
    shift rows of the truncated tick into view. Older rows can never reappear, so no other state
    is needed.
    """

    folder: str
    lines: int = defaults.FEED_LINES
    tick: timedelta = defaults.TICK
    per_tick: int = defaults.SAMPLES_PER_TICK

    def start(
        self, notices: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        samples = explode_notice_samples(notices, self.tick)
        return start_stream(samples, self._refresh, self._table().checkpoint, every)

    def read(self, spark: SparkSession) -> DataFrame:
        visible_lines = self._table().read(spark).filter(col("line_no") <= self.lines)
        return visible_lines.select("line_no", "tick_start", "notice_id", "line")

    def _refresh(self, samples: DataFrame, batch_id: int) -> None:
        table = self._table()
        previous_samples = table.read(samples.sparkSession, batch_id - 1).select(
            *samples.columns
        )
        max_lines = self.lines + self.per_tick
        feed_lines = build_feed_lines(
            samples.unionByName(previous_samples), max_lines, self.tick, self.per_tick
        )
        table.replace(feed_lines, batch_id)

    def _table(self) -> VersionedTable:
        return VersionedTable(
            self.folder,
            "tick_start timestamp, arrived_at timestamp, notice_id bigint, pos int, "
            "name string, age int, city string, line_no int, line string",
        )


@dataclass(frozen=True)
class TickCounts:
    """Counts requests and records per refresh tick."""

    folder: str
    tick: timedelta = defaults.TICK

    def start(
        self, notices: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        counts = (
            notices.groupBy(F.window("arrived_at", format_duration(self.tick)))
            .agg(
                count("*").alias("requests"),
                F.sum("record_count").alias("record_count"),
            )
            .select(col("window.start").alias("tick_start"), "requests", "record_count")
        )
        return start_upsert_stream(counts, self._table(), every, large_state=True)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._table().read(spark)

    def _table(self) -> VersionedTable:
        schema = "tick_start timestamp, requests bigint, record_count bigint"
        return VersionedTable(self.folder, schema, ["tick_start"])


@dataclass(frozen=True)
class BacklogAlerts:
    """Flags windows where ingested records exceed stored records by more than `threshold`.

    The two streams are aggregated together rather than joined, so a consumer that stops reporting
    still triggers alerts. Every window is stored with a flag, so a late report can clear an alert.
    """

    folder: str
    window: timedelta = timedelta(seconds=10)
    threshold: int = defaults.LAG_THRESHOLD

    def start(
        self, notices: DataFrame, reports: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        lag_growth = col("ingested") - col("stored")
        windows = aggregate_arrivals(notices, reports, self.window).select(
            col("at").alias("window_start"),
            col("ingested").alias("ingested_records"),
            col("stored").alias("stored_records"),
            lag_growth.alias("lag_growth"),
            (lag_growth > self.threshold).alias("is_alert"),
        )
        return start_upsert_stream(windows, self._table(), every)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._table().read(spark).filter("is_alert").drop("is_alert")

    def _table(self) -> VersionedTable:
        return VersionedTable(
            self.folder,
            "window_start timestamp, ingested_records bigint, stored_records bigint, "
            "lag_growth bigint, is_alert boolean",
            ["window_start"],
        )


@dataclass(frozen=True)
class Dashboard:
    """Groups the dashboard's metrics, alerts and feed, all stored under `folder`."""

    folder: str

    @property
    def figures(self) -> LiveDashboard:
        return LiveDashboard(f"{self.folder}/figures")

    @property
    def alerts(self) -> BacklogAlerts:
        return BacklogAlerts(f"{self.folder}/alerts")

    @property
    def feed(self) -> LiveFeed:
        return LiveFeed(f"{self.folder}/feed")

    def start(
        self, notices: DataFrame, reports: DataFrame, every: timedelta | None = None
    ) -> list[StreamingQuery]:
        """Start the streaming query for each dashboard component."""
        return [
            self.figures.start(notices, reports, every),
            self.alerts.start(notices, reports, every),
            self.feed.start(notices, every),
        ]
