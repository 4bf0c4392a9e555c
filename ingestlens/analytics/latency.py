"""Latency statistics for stored documents, beyond the dashboard's minimum, mean and maximum.

Latency is created_at minus sent_at, and is null when sent_at is missing. Negative values, caused by
clock skew, are included.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    call_function,
    col,
    count,
    explode,
    get,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    length,
    lit,
    posexplode,
    row_number,
    when,
)

from ingestlens import defaults
from ingestlens.functions.columns import floor_div, sketch_merge_salt
from ingestlens.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    SECOND,
    duration_to_micros,
    utc_date,
    window_start,
)
from ingestlens.operators.percentiles import exact_percentiles
from ingestlens.operators.records import latency_micros, with_latency

# Keeps the KLL sketch's rank error near 0.0001 and its size under a megabyte.
_SKETCH_SIZE = 32_768


def compute_hourly_percentiles(
    documents: DataFrame, percents: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute exact hourly latency percentiles in seconds, with total and `measured` counts."""
    latencies = documents.select(
        window_start("created_at", HOUR).alias("hour_start"),
        latency_micros().alias("micros"),
    )
    percentile_columns = {f"p{percent}": percent for percent in percents}
    counts = latencies.groupBy("hour_start").agg(
        count("*").alias("documents"), count("micros").alias("measured")
    )
    percentiles = exact_percentiles(
        latencies, ["hour_start"], "micros", percentile_columns
    )
    return counts.join(percentiles, "hour_start", "left").withColumns(
        {name: col(name) / MICROS_PER_SECOND for name in percentile_columns}
    )


def compute_approximate_quantiles(
    documents: DataFrame, per_milles: Sequence[int] = (500, 900, 990, 999)
) -> DataFrame:
    """Estimate daily and overall (`all`) latency quantiles in one pass by merging KLL sketches."""
    day = utc_date("created_at")
    quantiles = kll_sketch_get_quantile_bigint(
        kll_merge_agg_bigint("sketch", _SKETCH_SIZE),
        lit([per_mille / 1000 for per_mille in per_milles]),
    )
    return (
        _filter_with_send_time(documents)
        .groupBy(day.alias("day"), sketch_merge_salt())
        .agg(
            count("*").alias("measured"),
            kll_sketch_agg_bigint(latency_micros(), _SKETCH_SIZE).alias("sketch"),
        )
        .withColumn(
            "period_name", explode(array(col("day").cast("string"), lit("all")))
        )
        .groupBy("period_name")
        .agg(F.sum("measured").alias("measured"), quantiles.alias("quantiles"))
        .select(
            "period_name", "measured", posexplode("quantiles").alias("index", "micros")
        )
        .select(
            "period_name",
            get(lit(list(per_milles)), "index").alias("per_mille"),
            "measured",
            (col("micros") / MICROS_PER_SECOND).alias("latency_seconds"),
        )
    )


def compute_daily_histogram(
    documents: DataFrame, interval: timedelta = defaults.INTERVAL
) -> DataFrame:
    """Compute a daily latency histogram with the cumulative share of documents per bucket.

    Buckets have exclusive upper bounds of 0, 1, 2, 4, 8... times `interval`, which must be a whole
    number of seconds.
    """
    if interval % SECOND:
        raise ValueError(f"buckets are named in whole seconds, which {interval} is not")
    whole_intervals = floor_div(latency_micros(), duration_to_micros(interval))
    first_bound = lit(interval // SECOND).cast("bigint")
    upper_bound = (
        when(whole_intervals < 0, 0)
        .when(whole_intervals == 0, first_bound)
        .otherwise(
            call_function("shiftleft", first_bound, length(F.bin(whole_intervals)))
        )
    )
    by_day = Window.partitionBy("stored_on")
    share = F.sum("documents").over(by_day.orderBy("below_seconds")) / F.sum(
        "documents"
    ).over(by_day)
    return (
        _filter_with_send_time(documents)
        .groupBy(
            utc_date("created_at").alias("stored_on"),
            upper_bound.alias("below_seconds"),
        )
        .agg(count("*").alias("documents"))
        .withColumn("cumulative_share", share)
    )


def find_slowest_per_hour(documents: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` slowest documents per hour, with the mean latency of their batch.

    The batch mean helps distinguish individual stragglers from a slow batch.
    """
    latencies = with_latency(_filter_with_send_time(documents))
    rank_window = Window.partitionBy("hour_start").orderBy(
        latency_micros().desc(), "doc_id"
    )
    slowest = (
        latencies.withColumn("hour_start", window_start("created_at", HOUR))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
    )
    batch_means = latencies.groupBy("batch_id").agg(
        (avg(latency_micros()) / MICROS_PER_SECOND).alias("batch_avg_latency")
    )
    return slowest.join(batch_means, "batch_id").select(
        "hour_start",
        "place",
        "doc_id",
        "name",
        "batch_id",
        "latency_seconds",
        "batch_avg_latency",
    )


def _filter_with_send_time(documents: DataFrame) -> DataFrame:
    return documents.filter(col("sent_at").isNotNull())
