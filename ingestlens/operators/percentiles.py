"""Exact percentiles without sorting a whole group or collecting it in one task.

The first pass builds a histogram of narrow logarithmic buckets per group to locate the bucket
containing each target rank. The second pass sorts only the distinct values in those buckets.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, lit, log1p, signum, when

from ingestlens.functions.columns import floor_div
from ingestlens.operators.ordered import RunningAggregate, with_running_aggregates
from ingestlens.operators.reuse import join_lookup

# A bucket spans 0.1% of its values' magnitude, so all 64-bit integers fit in 90,000 buckets.
_BUCKETS_PER_LOG_UNIT = 1000


def exact_percentiles(
    rows: DataFrame, by: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return one row per group with non-null values, and one column per entry in `percentiles`.

    Uses the nearest-rank method: percentile p of n values is the value at rank ceiling(p * n / 100)
    in ascending order, with no interpolation. Null values are ignored, and the `by` columns must
    not be null. `rows` is read twice.
    """
    bucketed = rows.filter(col(value_col).isNotNull()).select(
        *by, value_col, _log_bucket(col(value_col)).alias("bucket")
    )
    bucket_keys = [*by, "bucket"]
    candidates = (
        join_lookup(
            bucketed, _find_percentile_buckets(bucketed, by, percentiles), bucket_keys
        )
        .groupBy(*bucket_keys, "total", "below", value_col)
        .count()
    )
    running_counts = with_running_aggregates(
        candidates,
        by=bucket_keys,
        order=[value_col],
        so_far=RunningAggregate(F.sum, "count"),
    )
    cumulative_count = col("below") + col("so_far")
    return running_counts.groupBy(*by).agg(
        *(
            F.min(
                when(cumulative_count >= _nearest_rank(percentile), col(value_col))
            ).alias(name)
            for name, percentile in percentiles.items()
        )
    )


def _find_percentile_buckets(
    bucketed: DataFrame, by: Sequence[str], percentiles: Mapping[str, int]
) -> DataFrame:
    """Return the buckets containing a percentile, with the group `total` and count `below` each."""
    group_window = Window.partitionBy(*by)
    histogram = (
        bucketed.groupBy(*by, "bucket")
        .count()
        .withColumn("total", F.sum("count").over(group_window))
        .withColumn(
            "below", F.sum("count").over(group_window.orderBy("bucket")) - col("count")
        )
    )
    min_rank = col("below") + 1
    max_rank = col("below") + col("count")
    has_percentile = reduce(
        or_,
        (
            _nearest_rank(percentile).between(min_rank, max_rank)
            for percentile in percentiles.values()
        ),
    )
    return histogram.filter(has_percentile).drop("count")


def _nearest_rank(percentile: int) -> Column:
    return greatest(floor_div(col("total") * percentile + 99, 100), lit(1))


def _log_bucket(value: Column) -> Column:
    return floor(
        signum(value) * log1p(F.abs(value.cast("double"))) * _BUCKETS_PER_LOG_UNIT
    )
