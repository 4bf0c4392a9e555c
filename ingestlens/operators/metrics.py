"""Compute the consumer's micro-batch metrics, and encode and decode metrics reports."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, max_by, min_by

from ingestlens import defaults
from ingestlens.functions.times import MICROS_PER_SECOND, duration_to_micros
from ingestlens.functions.wire import REPORT_RECORD_SCHEMA, encode_json
from ingestlens.operators.records import latency_micros, with_parsed_record

GAUGE_COLUMNS = ("min_latency", "max_latency", "avg_latency", "throughput")


def batch_metric_aggregates(
    interval: timedelta = defaults.INTERVAL,
) -> dict[str, Column]:
    """Return aggregate expressions for batch_time, record_count and `GAUGE_COLUMNS`.

    Documents with a null latency are counted but excluded from latency statistics. Throughput uses
    the configured `interval` rather than elapsed time, so it is overstated when a batch overruns.
    """
    latency = latency_micros()
    return {
        "batch_time": F.min("created_at"),
        "record_count": count("*"),
        "min_latency": F.min(latency) / MICROS_PER_SECOND,
        "max_latency": F.max(latency) / MICROS_PER_SECOND,
        "avg_latency": avg(latency) / MICROS_PER_SECOND,
        "throughput": count("*") / (duration_to_micros(interval) / MICROS_PER_SECOND),
    }


def compute_batch_metrics(
    documents: DataFrame,
    by: Sequence[str] = (),
    interval: timedelta = defaults.INTERVAL,
    **extra: Column,
) -> DataFrame:
    """Compute `batch_metric_aggregates` and any `extra` aggregates for each `by` group."""
    aggregates = {**batch_metric_aggregates(interval), **extra}
    return documents.groupBy(*by).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )


def report_message(metrics: Mapping[str, Column], batch_id: int) -> Column:
    """Encode the metrics of micro-batch `batch_id` as a JSON message, omitting null fields."""
    report_cols = {
        **metrics,
        "count": metrics["record_count"],
        "batch_id": lit(batch_id),
    }
    fields = (
        report_cols[name].alias(name)
        for name in REPORT_RECORD_SCHEMA.fields
        if name in report_cols
    )
    return encode_json(*fields).alias("value")


def encode_reports(metrics: DataFrame, batch_id: int) -> DataFrame:
    """Encode the output of `compute_batch_metrics` as messages for micro-batch `batch_id`."""
    return metrics.select(
        report_message({name: col(name) for name in metrics.columns}, batch_id)
    )


def decode_reports(messages: DataFrame, *extra: str) -> DataFrame:
    """Parse each metrics message, adding record_count, `GAUGE_COLUMNS` and the `extra` fields.

    A message is valid if it is a JSON object with an integer count; otherwise its record_count is
    null. Any other field is null unless it has the expected JSON type.
    """
    return (
        with_parsed_record(
            messages, "value", REPORT_RECORD_SCHEMA, "count", *GAUGE_COLUMNS, *extra
        )
        .select(*messages.columns, "record.*")
        .withColumnRenamed("count", "record_count")
    )


def is_valid() -> Column:
    """Return whether a row from `decode_reports` is a valid report."""
    return col("record_count").isNotNull()


def decode_valid_reports(messages: DataFrame, *extra: str) -> DataFrame:
    """Decode metrics messages and keep the valid ones, including duplicates and replays."""
    return decode_reports(messages, *extra).filter(is_valid()).drop("value")


def decode_published_reports(messages: DataFrame) -> DataFrame:
    """Decode the valid reports published by the consumer, using append time as `arrived_at`."""
    return decode_valid_reports(messages, "batch_id").withColumnRenamed(
        "appended_at", "arrived_at"
    )


def deduplicate_reports(reports: DataFrame) -> DataFrame:
    """Keep the earliest valid report for each batch_id, ignoring later replays."""
    return reports.groupBy("batch_id").agg(
        F.min("arrived_at").alias("arrived_at"),
        *(
            min_by(name, "arrived_at").alias(name)
            for name in ("record_count", *GAUGE_COLUMNS)
        ),
    )


def get_latest_reports(messages: DataFrame) -> DataFrame:
    """Return the latest report per batch_time, for topics where updates supersede earlier reports."""
    return (
        decode_valid_reports(messages, "batch_id", "batch_time")
        .groupBy("batch_time")
        .agg(
            *(
                max_by(name, "batch_id").alias(name)
                for name in ("record_count", *GAUGE_COLUMNS)
            )
        )
    )
