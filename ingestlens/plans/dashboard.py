"""Batch and streaming plans for the dashboard metrics."""

from pyspark.sql import DataFrame, SparkSession

from ingestlens.analytics.capacity import count_hourly_pushes
from ingestlens.operators import dashboard, feed
from ingestlens.plans.inputs import read_reports, stream_reports
from ingestlens.session import new_work_folder
from ingestlens.sources.tables import read_table, stream_table
from ingestlens.streaming.dashboard import (
    BacklogAlerts,
    LiveDashboard,
    LiveFeed,
    MetricsRelay,
    TickCounts,
)


def dashboard_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven dashboard metrics, formatted for display.

    Returns one row of strings: the ingested and stored totals, the lag between them, and the
    throughput and three latencies from the latest valid report. The snapshot is computed from the
    logs, so it covers the full history rather than a single page visit.
    """
    notices = read_table(spark, data_dir, "ingest_notices")
    return dashboard.format_snapshot(
        dashboard.build_snapshot(notices, read_reports(spark, data_dir))
    )


def lag_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ingested total, stored total and lag at each dashboard refresh.

    Shows how the backlog grows and drains. Returns cumulative totals for each 250-millisecond tick
    in which a notice or a valid report arrived.
    """
    notices = read_table(spark, data_dir, "ingest_notices")
    return dashboard.build_lag_timeline(notices, read_reports(spark, data_dir))


def gauge_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gauge values and their staleness per second.

    Gauges retain the last report's values, so a failed consumer still appears active. Returns one
    row per second with any arrival, with the report displayed then and its age in `stale_seconds`.
    """
    notices = read_table(spark, data_dir, "ingest_notices")
    return dashboard.build_gauge_timeline(notices, read_reports(spark, data_dir))


def visit_dashboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final dashboard snapshot for each page visit.

    Counters start at page load, so totals differ between viewers and from the logs. Returns one row
    per visit with its totals, lag and gauges at the time the page was closed.
    """
    return dashboard.build_visit_snapshots(
        read_table(spark, data_dir, "dashboard_visits"),
        read_table(spark, data_dir, "ingest_notices"),
        read_reports(spark, data_dir),
    )


def dashboard_push_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages the gateway pushed to open dashboard pages per hour.

    Every notice and valid report fans out to every open page, so idle pages multiply the gateway's
    load. Returns one row per hour with its `updates`, the peak fan-out of a single update, and the
    total `pushes`.
    """
    return count_hourly_pushes(
        read_table(spark, data_dir, "dashboard_visits"),
        read_table(spark, data_dir, "ingest_notices"),
        read_reports(spark, data_dir),
    )


def recent_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user samples displayed at each refresh over the full history.

    A refresh displays only the last 20 samples since the previous one. Each row has a sample's
    tick, position within the tick, name, age and city. Email and password are never displayed.
    """
    return feed.get_recent_samples(read_table(spark, data_dir, "ingest_notices"))


def relay_metrics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the metrics stream into the dashboard's log, and return the log.

    Each message with an integer count becomes a typed row, including duplicates. All others are
    quarantined unchanged, so that a malformed message cannot stop the dashboard.
    """
    relay = MetricsRelay(new_work_folder(spark, "relay"))
    relay.start(stream_table(spark, data_dir, "metric_messages")).awaitTermination()
    return relay.reports.read(spark)


def live_dashboard_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update totals, lag and gauges from the notice and metrics streams.

    The streaming version of `dashboard_snapshot`. It persists the same seven metrics as one numeric
    row that survives restarts without double counting.
    """
    live_dashboard = LiveDashboard(new_work_folder(spark, "dashboard"))
    notices = stream_table(spark, data_dir, "ingest_notices")
    live_dashboard.start(notices, stream_reports(spark, data_dir)).awaitTermination()
    return live_dashboard.read(spark)


def live_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the feed of recently ingested users from the notice stream.

    The feed holds 50 lines such as `[08:05:09] LYON User_7 (41 yo) ingested.` Each refresh prepends
    up to 20, so ticks are ordered newest first and samples within a tick oldest first.
    """
    live_feed = LiveFeed(new_work_folder(spark, "feed"))
    live_feed.start(stream_table(spark, data_dir, "ingest_notices")).awaitTermination()
    return live_feed.read(spark)


def tick_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and records per refresh tick from the notice stream.

    The dashboard refreshes every 250 milliseconds rather than on every request. Returns one row per
    tick. Late notices are still counted in their original tick.
    """
    tick_counts = TickCounts(new_work_folder(spark, "ticks"))
    tick_counts.start(
        stream_table(spark, data_dir, "ingest_notices")
    ).awaitTermination()
    return tick_counts.read(spark)


def falling_behind_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect windows of rapid backlog growth from the notice and metrics streams.

    Returns one row per ten-second window in which over 10,000 more records were ingested than
    stored. Alerts also fire if the consumer reports nothing, and a late report can retract one.
    """
    alerts = BacklogAlerts(new_work_folder(spark, "alerts"))
    notices = stream_table(spark, data_dir, "ingest_notices")
    alerts.start(notices, stream_reports(spark, data_dir)).awaitTermination()
    return alerts.read(spark)
