"""Micro-batch metrics derived from consumer reports.

`reports` holds valid metrics messages, and `batches` holds the first report per batch_id.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    length,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from ingestlens.functions.times import DAY, HOUR, MINUTE, seconds_between, window_start
from ingestlens.operators.ordered import RunningAggregate, with_running_aggregates
from ingestlens.operators.percentiles import exact_percentiles
from ingestlens.operators.reuse import join_lookup, materialize

_GRAINS = {"minute": MINUTE, "hour": HOUR, "day": DAY}

# The median absolute deviation of a standard normal distribution.
_MAD_SCALE_FACTOR = 0.6745


def roll_up_batch_metrics(batches: DataFrame) -> DataFrame:
    """Aggregate batch metrics by minute, hour and day. Mean latency is weighted by batch size."""
    count = col("record_count")
    latency = col("avg_latency")
    weight = when(latency.isNotNull() & (count > 0), count)
    minute_metrics = batches.groupBy(
        window_start("arrived_at", MINUTE).alias("at")
    ).agg(
        F.count("*").alias("batches"),
        F.sum(count).alias("record_count"),
        F.min("min_latency").alias("min_latency"),
        F.max("max_latency").alias("max_latency"),
        F.sum(weight * latency).alias("weighted"),
        F.sum(weight).alias("weight"),
        F.max("throughput").alias("throughput"),
    )
    periods = [
        struct(
            lit(grain).alias("grain"),
            window_start("at", duration).alias("period_start"),
        )
        for grain, duration in _GRAINS.items()
    ]
    return (
        minute_metrics.select("*", inline(array(*periods)))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("batches").alias("batches"),
            F.sum(count).alias("record_count"),
            F.min("min_latency").alias("min_latency"),
            F.max("max_latency").alias("max_latency"),
            (F.sum("weighted") / F.sum("weight")).alias("avg_latency"),
            F.max("throughput").alias("peak_throughput"),
        )
    )


def compute_elapsed_throughput(batches: DataFrame) -> DataFrame:
    """Compare each batch's reported throughput with the rate measured since the previous batch."""
    with_previous = with_running_aggregates(
        materialize(
            batches.select("batch_id", "arrived_at", "record_count", "throughput")
        ),
        order=["arrived_at", "batch_id"],
        previous_at=RunningAggregate(F.max, "arrived_at", inclusive=False),
    )
    elapsed = seconds_between("previous_at", "arrived_at")
    return with_previous.select(
        "batch_id",
        "record_count",
        col("throughput").alias("reported_throughput"),
        elapsed.alias("elapsed_seconds"),
        try_divide("record_count", elapsed).alias("measured_throughput"),
    )


def find_replayed_batches(reports: DataFrame) -> DataFrame:
    """Find batches reported more than once and the `overcount` they add to the stored total."""
    attempts = reports.groupBy("batch_id", "arrived_at", "record_count").count()
    reported_total = F.sum(col("record_count") * col("count"))
    return (
        attempts.groupBy("batch_id")
        .agg(
            F.sum("count").alias("messages"),
            F.count("*").alias("attempts"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
            (reported_total - min_by("record_count", "arrived_at")).alias("overcount"),
        )
        .filter(col("messages") > 1)
    )


def find_latency_outliers(batches: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Find batches whose mean latency is an outlier for their size class.

    `size_class` is the number of digits in the record count. `score` is a robust z-score based on
    the class median and median absolute deviation (MAD). Classes with zero MAD yield no outliers.
    """
    group_keys = ["size_class"]
    classified = materialize(
        batches.filter(
            (col("record_count") > 0) & col("avg_latency").isNotNull()
        ).select(
            "batch_id",
            length(col("record_count").cast("string")).alias("size_class"),
            "avg_latency",
        )
    )
    medians = exact_percentiles(
        classified, group_keys, "avg_latency", {"usual_latency": 50}
    )
    residual = col("avg_latency") - col("usual_latency")
    deviations = join_lookup(classified, medians, group_keys).withColumn(
        "deviation", F.abs(residual)
    )
    mad_by_class = exact_percentiles(
        deviations, group_keys, "deviation", {"spread": 50}
    )
    return (
        join_lookup(deviations, mad_by_class, group_keys)
        .withColumn("score", try_divide(_MAD_SCALE_FACTOR * residual, col("spread")))
        .filter(F.abs("score") > threshold)
        .select("batch_id", "size_class", "avg_latency", "usual_latency", "score")
    )
