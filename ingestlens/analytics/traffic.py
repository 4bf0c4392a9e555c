"""Worker and broker reports derived from the gateway's request log."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    min_by,
    signum,
    stack,
    struct,
    unix_micros,
    when,
)

from ingestlens import defaults
from ingestlens.functions.columns import floor_div, or_zero
from ingestlens.functions.strict_json import array_elements, array_length
from ingestlens.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    seconds_between,
    duration_to_micros,
    window_start,
)
from ingestlens.operators import gateway
from ingestlens.operators.ordered import (
    RunningAggregate,
    row_number,
    with_running_aggregates,
)
from ingestlens.operators.percentiles import exact_percentiles
from ingestlens.operators.records import decode_messages
from ingestlens.operators.reuse import materialize
from ingestlens.operators.sessions import aggregate_session_slots, with_session_start

# Time zone offsets are multiples of this step.
_TIMEZONE_OFFSET_STEP = timedelta(minutes=15)


def summarize_hourly_traffic(
    requests: DataFrame, max_bytes: int = defaults.MAX_BODY_BYTES
) -> DataFrame:
    """Summarize status counts, published and lost records, and response time by worker and hour."""
    status = col("status")
    request_statuses = {
        "accepted": gateway.ACCEPTED,
        "too_large": gateway.TOO_LARGE,
        "not_array": gateway.NOT_ARRAY,
        "failed": gateway.FAILED,
    }
    record_statuses = {
        "published_records": gateway.ACCEPTED,
        "lost_records": gateway.FAILED,
    }
    return (
        gateway.validate_requests(requests, max_bytes)
        .groupBy("worker_id", window_start("arrived_at", HOUR).alias("hour_start"))
        .agg(
            *(
                count_if(status == code).alias(name)
                for name, code in request_statuses.items()
            ),
            *(
                or_zero(F.sum(when(status == code, col("record_count")))).alias(name)
                for name, code in record_statuses.items()
            ),
            (avg(micros_between("arrived_at", "finished_at")) / 1000).alias(
                "avg_response_ms"
            ),
        )
    )


def find_outages(
    requests: DataFrame, max_gap: timedelta = timedelta(seconds=10)
) -> DataFrame:
    """Sessionize broker failures into outages and count the affected workers and records.

    Consecutive failures at most `max_gap` apart belong to the same outage.
    """
    failures = materialize(
        aggregate_session_slots(
            requests.filter(gateway.broker_failed()),
            ["worker_id"],
            "arrived_at",
            max_gap,
            count("*").alias("requests"),
            or_zero(F.sum(array_length("body"))).alias("record_count"),
        )
    )
    slots = failures.groupBy("slot").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
    )
    return (
        failures.join(
            with_session_start(slots, [], max_gap).select("slot", "started_at"), "slot"
        )
        .groupBy("started_at")
        .agg(
            F.max("last_at").alias("ended_at"),
            F.sum("requests").alias("requests"),
            count_distinct("worker_id").alias("workers"),
            F.sum("record_count").alias("record_count"),
        )
    )


def find_duplicate_envelopes(requests: DataFrame) -> DataFrame:
    """Find requests that resend a non-empty envelope, with the delay since the first attempt."""
    attempts = materialize(
        requests.select(
            "request_id",
            "arrived_at",
            gateway.body_digest(),
            array_length("body").alias("record_count"),
        )
    ).filter(col("record_count") > 0)
    numbered_attempts = with_running_aggregates(
        attempts,
        by=["digest"],
        order=["arrived_at", "request_id"],
        attempt_no=row_number(),
        first=RunningAggregate(F.min, struct("arrived_at", "request_id")),
    )
    return numbered_attempts.filter(col("attempt_no") > 1).select(
        "request_id",
        col("first.request_id").alias("first_request_id"),
        "attempt_no",
        "record_count",
        seconds_between("first.arrived_at", "arrived_at").alias("delay_seconds"),
    )


def compute_peak_concurrency(
    requests: DataFrame, limit: int = defaults.CONCURRENCY
) -> DataFrame:
    """Compute each worker's peak number of in-flight requests and the time spent above `limit`.

    A request is in flight during [arrived_at, finished_at). Unfinished and zero-duration
    requests are excluded.
    """
    events = stack(lit(2), "arrived_at", lit(1), "finished_at", lit(-1)).alias(
        "at", "step"
    )
    deltas = (
        requests.filter(col("finished_at") > col("arrived_at"))
        .select("worker_id", events)
        .groupBy("worker_id", "at")
        .agg(F.sum("step").alias("change"), count_if(col("step") > 0).alias("started"))
    )
    concurrency = with_running_aggregates(
        deltas,
        by=["worker_id"],
        order=["at"],
        in_flight=RunningAggregate(F.sum, "change"),
    )
    in_flight = col("in_flight")
    # Total time above the limit is sum(end times) - sum(start times) of the over-limit periods.
    crossing_sign = (in_flight - col("change") > limit).cast("int") - (
        in_flight > limit
    ).cast("int")
    micros_over_limit = F.sum(
        when(crossing_sign != 0, crossing_sign * unix_micros("at")).cast("decimal(28)")
    )
    return concurrency.groupBy("worker_id").agg(
        F.sum("started").alias("requests"),
        F.max(in_flight).alias("peak_in_flight"),
        min_by("at", struct(-in_flight, "at")).alias("peak_at"),
        (or_zero(micros_over_limit).cast("bigint") / MICROS_PER_SECOND).alias(
            "seconds_over_limit"
        ),
    )


def estimate_clock_skew(requests: DataFrame) -> DataFrame:
    """Estimate each worker's clock skew (sent_at - arrived_at) and implied time zone offset.

    The median is robust to the few records that arrive hours late. `zone_minutes` is the median
    rounded to the nearest 15 minutes, with ties rounded away from zero.
    """
    records = explode(array_elements("body")).alias("value")
    decoded = decode_messages(
        requests.select("worker_id", "arrived_at", records), "sent_at"
    )
    skew_micros = micros_between("arrived_at", "sent_at")
    skews = materialize(decoded.select("worker_id", skew_micros.alias("lead")))
    counts = skews.groupBy("worker_id").agg(
        count("lead").alias("record_count"),
        count_if(col("lead") > 0).alias("future_records"),
    )
    median = col("median")
    step_micros = duration_to_micros(_TIMEZONE_OFFSET_STEP)
    offset_steps = signum(median).cast("bigint") * floor_div(
        F.abs(median) + step_micros // 2, step_micros
    )
    medians = exact_percentiles(skews, ["worker_id"], "lead", {"median": 50})
    return counts.join(medians, "worker_id").select(
        *counts.columns,
        (median / MICROS_PER_SECOND).alias("median_lead"),
        (offset_steps * (_TIMEZONE_OFFSET_STEP // MINUTE)).alias("zone_minutes"),
    )
