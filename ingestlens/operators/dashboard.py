"""Dashboard metrics, as snapshots and time series.

Ingest `notices` (arrived_at, record_count) add to the ingested total. Valid metrics `reports` add
to the stored total and set the gauges. Lag is the difference between the totals, clamped at 0.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    stack,
    struct,
    timestamp_micros,
    when,
)

from ingestlens import defaults
from ingestlens.functions.columns import or_zero
from ingestlens.functions.display import format_three_decimals, format_whole_number
from ingestlens.functions.times import (
    MICROSECOND,
    SECOND,
    next_trigger,
    seconds_between,
    window_start,
)
from ingestlens.operators.ordered import (
    RunningAggregate,
    accumulate_over_windows,
    with_running_aggregates,
)

GAUGES = ("throughput", "min_latency", "avg_latency", "max_latency")

_END_OF_TIME_MICROS = 2**63 - 1


def aggregate_arrivals(
    notices: DataFrame, reports: DataFrame, window_size: timedelta | None = None
) -> DataFrame:
    """Aggregate events per tumbling window starting at `at`, or globally if `window_size` is None.

    Returns the `ingested` and `stored` sums, and `reading`, a struct of the latest report's gauges,
    arrived_at and batch_id. Supports batch and streaming DataFrames.
    """
    reading = struct("arrived_at", "batch_id", *GAUGES).alias("reading")
    events_df = notices.select(
        "arrived_at", col("record_count").alias("ingested")
    ).unionByName(
        reports.select("arrived_at", col("record_count").alias("stored"), reading),
        allowMissingColumns=True,
    )
    group_cols = (
        []
        if window_size is None
        else [window_start("arrived_at", window_size).alias("at")]
    )
    return events_df.groupBy(*group_cols).agg(
        or_zero(F.sum("ingested")).alias("ingested"),
        or_zero(F.sum("stored")).alias("stored"),
        F.max("reading").alias("reading"),
    )


def with_state_before(
    notices: DataFrame, reports: DataFrame, timestamps_df: DataFrame, id_col: str
) -> DataFrame:
    """Add `ingested`, `stored` and `reading` to `timestamps_df`, as of just before each `at`."""
    timeline_df = timestamps_df.unionByName(
        aggregate_arrivals(notices, reports, MICROSECOND), allowMissingColumns=True
    ).withColumn("is_arrival", col(id_col).isNull())
    states_df = with_running_aggregates(
        timeline_df,
        order=["at", "is_arrival", id_col],
        ingested=RunningAggregate(F.sum, "ingested"),
        stored=RunningAggregate(F.sum, "stored"),
        reading=RunningAggregate(F.max, "reading"),
    )
    return (
        states_df.filter(~col("is_arrival"))
        .drop("is_arrival")
        .fillna(0, ["ingested", "stored"])
    )


def clamped_lag() -> Column:
    """Return `ingested` minus `stored`, clamped at 0."""
    return greatest(col("ingested") - col("stored"), lit(0))


def build_snapshot(notices: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the seven metrics in one row, all 0 before any data. Supports batch and streaming."""
    return aggregate_arrivals(notices, reports).select(
        *_total_columns(), *_gauge_columns()
    )


def format_snapshot(snapshot_df: DataFrame) -> DataFrame:
    """Format the output of `build_snapshot` as the strings shown on the dashboard."""
    return snapshot_df.withColumns(
        {
            name: (
                format_three_decimals(name)
                if name.endswith("_latency")
                else format_whole_number(name)
            )
            for name in snapshot_df.columns
        }
    )


def build_lag_timeline(
    notices: DataFrame, reports: DataFrame, tick: timedelta = defaults.TICK
) -> DataFrame:
    """Return both running totals and the lag at the end of each tick that has events.

    Only the lag is clamped: a surplus of stored records still carries over to later ticks.
    """
    totals_df = accumulate_over_windows(
        aggregate_arrivals(notices, reports, tick),
        tick,
        ingested=RunningAggregate(F.sum, "ingested"),
        stored=RunningAggregate(F.sum, "stored"),
    )
    return totals_df.select(col("at").alias("tick_start"), *_total_columns())


def build_gauge_timeline(notices: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the gauges and their staleness at the end of each second that has events."""
    readings_df = accumulate_over_windows(
        aggregate_arrivals(notices, reports, SECOND),
        SECOND,
        reading=RunningAggregate(F.max, "reading"),
    )
    return readings_df.select(
        col("at").alias("second_start"),
        "reading.batch_id",
        *_gauge_columns(),
        seconds_between("reading.arrived_at", next_trigger("at", SECOND)).alias(
            "stale_seconds"
        ),
    )


def build_visit_snapshots(
    visits: DataFrame, notices: DataFrame, reports: DataFrame
) -> DataFrame:
    """Return the last metrics shown in each visit, counting only events since the page loaded.

    Totals are the state at close minus the state at open, which avoids a range join between
    visits and events.
    """
    end = coalesce("closed_at", timestamp_micros(lit(_END_OF_TIME_MICROS)))
    boundaries_df = visits.select(
        "visit_id",
        "opened_at",
        stack(lit(2), "opened_at", lit(-1), greatest("opened_at", end), lit(1)).alias(
            "at", "sign"
        ),
    )
    visit_reading = when(col("reading.arrived_at") >= col("opened_at"), col("reading"))
    return (
        with_state_before(notices, reports, boundaries_df, "visit_id")
        .groupBy("visit_id")
        .agg(
            F.sum(col("sign") * col("ingested")).alias("ingested"),
            F.sum(col("sign") * col("stored")).alias("stored"),
            F.max(visit_reading).alias("reading"),
        )
        .select(
            "visit_id",
            *_total_columns(),
            *_gauge_columns(["throughput", "avg_latency"]),
        )
    )


def _total_columns() -> list[Column]:
    return [
        col("ingested").alias("total_ingested"),
        col("stored").alias("db_count"),
        clamped_lag().alias("lag"),
    ]


def _gauge_columns(names: Sequence[str] = GAUGES) -> list[Column]:
    """Return the gauge columns: 0 before the first report, null if missing from the latest one."""
    reading = col("reading")
    return [
        when(reading.isNull(), 0.0).otherwise(reading[name]).alias(name)
        for name in names
    ]
