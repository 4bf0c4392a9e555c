"""Least-squares models of latency, request cost and traffic, fitted by aggregation."""

from collections.abc import Sequence
from datetime import timedelta
from fractions import Fraction
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    regr_intercept,
    regr_r2,
    regr_slope,
    sequence,
    timestamp_micros,
    when,
)

from ingestlens import defaults
from ingestlens.functions.columns import or_zero
from ingestlens.functions.times import micros_between, duration_to_micros, window_number
from ingestlens.operators.dashboard import clamped_lag, with_state_before
from ingestlens.operators.gateway import is_accepted, validate_requests
from ingestlens.operators.reuse import materialize, materialize_and_observe

# Fitted values smaller than this are floating-point noise around 0.
_EPSILON = 1e-9


def fit_latency_by_backlog(
    notices: DataFrame,
    batches: DataFrame,
    max_latency: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Fit a linear regression of mean batch latency on the preceding backlog. Returns one row.

    Mean latencies that are negative or above `max_latency` indicate clock skew and are excluded.
    The fit is null with fewer than two distinct backlog values. r_squared is also null if latency
    is constant.
    """
    batches = materialize(batches)
    valid_batches = batches.filter(
        col("avg_latency").between(0, max_latency.total_seconds())
    )
    observations = valid_batches.select(
        "batch_id", col("arrived_at").alias("at"), "avg_latency"
    )
    latency = col("avg_latency")
    backlog = clamped_lag()
    return with_state_before(notices, batches, observations, "batch_id").agg(
        F.count("*").alias("examples"),
        when(_has_variance(backlog), regr_intercept(latency, backlog)).alias(
            "intercept"
        ),
        when(_has_variance(backlog), regr_slope(latency, backlog)).alias("slope"),
        when(
            _has_variance(backlog) & _has_variance(latency), regr_r2(latency, backlog)
        ).alias("r_squared"),
    )


def estimate_request_costs(
    requests: DataFrame, size: int = defaults.ENVELOPE_SIZE
) -> DataFrame:
    """Estimate each worker's fixed and per-record request cost in milliseconds.

    Also predicts the duration of a request with `size` records. The model is fitted on published
    requests that finished. Estimates are null for a worker that sent only one request size.
    """
    duration = micros_between("arrived_at", "finished_at") / 1000
    count = col("record_count")
    intercept = regr_intercept(duration, count)
    slope = regr_slope(duration, count)
    estimates = {
        "fixed_ms": intercept,
        "per_record_ms": slope,
        "predicted_ms": intercept + slope * size,
    }
    return (
        validate_requests(requests)
        .filter(is_accepted() & (duration >= 0))
        .groupBy("worker_id")
        .agg(
            F.count("*").alias("examples"),
            *(
                when(_has_variance(count), _snap_to_zero(value)).alias(name)
                for name, value in estimates.items()
            ),
        )
    )


def forecast_ingest(
    notices: DataFrame, window: timedelta = timedelta(seconds=10), num_lags: int = 3
) -> DataFrame:
    """Forecast the next window's record count from the last `num_lags` windows.

    Returns one row per window with a notice. A single linear model is fitted on all of those
    windows except the latest, whose next_count is not yet known. The forecast is null if the fit
    has no unique solution.
    """
    windows = notices.groupBy(window_number("arrived_at", window).alias("number"))
    totals, latest_window = materialize_and_observe(
        windows.agg(F.sum("record_count").alias("total")), F.max("number")
    )

    # Each total is exploded to the windows that use it as a lag feature or as the target.
    def total_at(steps_back: int) -> Column:
        return F.max(when(col("steps_back") == steps_back, col("total")))

    features = [f"back_{lag}" for lag in range(num_lags)]
    examples = (
        totals.withColumn("steps_back", explode(sequence(lit(-1), lit(num_lags - 1))))
        .groupBy((col("number") + col("steps_back")).alias("number"))
        .agg(
            *(total_at(lag).alias(name) for lag, name in enumerate(features)),
            or_zero(total_at(-1)).alias("ahead"),
        )
        .filter(col(features[0]).isNotNull())
        .fillna(0, features)
        .withColumn(
            "next_count", when(col("number") != lit(latest_window), col("ahead"))
        )
    )
    terms = [lit(1), *map(col, features)]
    weights = fit_exact_least_squares(
        examples.dropna(subset="next_count"), terms, col("next_count")
    )
    forecast = sum(map(mul, terms, weights)) if weights else lit(None)
    return examples.select(
        timestamp_micros(col("number") * duration_to_micros(window)).alias(
            "window_start"
        ),
        col(features[0]).alias("record_count"),
        "next_count",
        forecast.cast("double").alias("forecast"),
    )


def fit_exact_least_squares(
    examples: DataFrame, terms: Sequence[Column], target: Column
) -> list[float] | None:
    """Return least-squares weights for integer `terms` and `target`, or None if not unique.

    Spark aggregates the normal equations exactly and they are solved with rational arithmetic, so
    collinearity detection does not depend on a floating-point tolerance.
    """
    decimals = [value.cast("decimal(18)") for value in (*terms, target)]
    equations = [
        array(*(or_zero(F.sum(left * right)) for right in decimals))
        for left in decimals[:-1]
    ]
    matrix = [
        [Fraction(cell) for cell in row] for row in examples.agg(*equations).first()
    ]
    # The matrix is positive semidefinite, so a zero pivot means that it is singular.
    for index, row in enumerate(matrix):
        pivot = row[index]
        if pivot == 0:
            return None
        row[:] = [cell / pivot for cell in row]
        for other in matrix:
            if other is not row:
                other[:] = [
                    cell - other[index] * pivot_cell
                    for cell, pivot_cell in zip(other, row)
                ]
    return [float(row[-1]) for row in matrix]


def _has_variance(value: Column) -> Column:
    return F.min(value) < F.max(value)


def _snap_to_zero(value: Column) -> Column:
    return when(F.abs(value) < _EPSILON, 0.0).otherwise(value)
