"""Health reports for the record topic: partition skew, offset gaps, ordering, lag and content."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    col,
    count,
    count_if,
    inline,
    inline_outer,
    length,
    lit,
    nullifzero,
    stack,
    struct,
    when,
)

from ingestlens import defaults
from ingestlens.functions.columns import (
    byte_size,
    floor_div,
    sketch_merge_salt,
    or_zero,
)
from ingestlens.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    duration_to_micros,
    utc_date,
    window_start,
)
from ingestlens.functions.wire import TRACED_USER_RECORD_SCHEMA, USER_RECORD_SCHEMA
from ingestlens.operators.metrics import compute_batch_metrics
from ingestlens.operators.offsets import (
    assign_batches,
    is_pending,
    get_partition_offsets,
    with_partition_offsets,
)
from ingestlens.operators.ordered import (
    RunningAggregate,
    accumulate_over_windows,
    position_block,
    with_running_aggregates,
)
from ingestlens.operators.records import decode_messages
from ingestlens.operators.reuse import materialize, materialize_and_observe
from ingestlens.schemas import USER_FIELDS


def compute_daily_partition_skew(messages: DataFrame) -> DataFrame:
    """Compute daily message and byte counts per partition, and skew relative to the daily mean."""
    partition_stats = materialize(
        messages.groupBy(
            utc_date("appended_at").alias("appended_on"), "partition_id"
        ).agg(
            count("*").alias("messages"),
            F.sum(byte_size("value")).alias("total_bytes"),
            F.max(byte_size("value")).alias("largest_bytes"),
        )
    )
    daily_stats = partition_stats.groupBy("appended_on").agg(
        F.sum("messages").alias("day_total"), avg("messages").alias("day_mean")
    )
    return partition_stats.join(daily_stats, "appended_on").select(
        *partition_stats.columns,
        (col("messages") / col("day_total")).alias("message_share"),
        (col("messages") / col("day_mean")).alias("load_ratio"),
    )


def find_missing_offsets(messages: DataFrame) -> DataFrame:
    """Find offset gaps in each partition, with the append times of the surrounding messages."""
    with_previous = _with_running_by_partition(
        messages.select("partition_id", "msg_offset", "appended_at"),
        before=RunningAggregate(
            F.max, struct("msg_offset", "appended_at"), inclusive=False
        ),
    )
    previous_offset = col("before.msg_offset")
    current_offset = col("msg_offset")
    return with_previous.filter(current_offset - previous_offset > 1).select(
        "partition_id",
        (previous_offset + 1).alias("first_missing"),
        (current_offset - 1).alias("last_missing"),
        (current_offset - previous_offset - 1).alias("missing_offsets"),
        col("before.appended_at").alias("before_at"),
        col("appended_at").alias("after_at"),
    )


def count_out_of_order_messages(messages: DataFrame) -> DataFrame:
    """Count out-of-order messages per partition and measure their lateness.

    A message counts as `behind` if a message at a lower offset has a later sent_at.
    """
    decoded = decode_messages(
        messages.select("partition_id", "msg_offset", "value"), "sent_at"
    )
    with_latest = _with_running_by_partition(
        materialize(decoded), latest=RunningAggregate(F.max, "sent_at")
    )
    lateness_micros = nullifzero(micros_between("sent_at", "latest"))
    return with_latest.groupBy("partition_id").agg(
        count("*").alias("messages"),
        count("sent_at").alias("stamped"),
        count(lateness_micros).alias("behind"),
        (F.max(lateness_micros) / MICROS_PER_SECOND).alias("max_behind_seconds"),
        (avg(lateness_micros) / MICROS_PER_SECOND).alias("avg_behind_seconds"),
    )


def compute_consumer_lag(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Compute consumer lag per partition, relative to the committed offset.

    Offsets can have gaps, so pending messages are counted instead of subtracting offsets.
    """
    backlog = (
        with_partition_offsets(messages, offsets)
        .groupBy("partition_id")
        .agg(
            (F.max("msg_offset") + 1).alias("end_offset"),
            count_if(is_pending()).alias("messages"),
            F.sum(when(is_pending(), byte_size("value"))).alias("bytes"),
            F.min(when(is_pending(), col("appended_at"))).alias("oldest_pending_at"),
        )
    )
    return backlog.join(get_partition_offsets(offsets), "partition_id", "full").select(
        "partition_id",
        "end_offset",
        "committed_offset",
        or_zero("messages").alias("pending_messages"),
        or_zero("bytes").alias("pending_bytes"),
        "oldest_pending_at",
    )


def compute_backlog_timeline(
    messages: DataFrame, offsets: DataFrame, window_size: timedelta = MINUTE
) -> DataFrame:
    """Count appended, consumed and pending messages for each time window with activity.

    Unlike the dashboard's lag, this is computed from the topic itself, so lost notices and
    duplicate reports do not affect it. A message leaves the backlog when its batch commits.
    """
    committed_offsets = offsets.filter(col("committed_at").isNotNull())
    with_commit_time = assign_batches(
        messages.drop("value"), committed_offsets, "committed_at"
    )
    backlog_deltas = stack(lit(2), "appended_at", lit(1), "committed_at", lit(-1))
    window_counts = (
        with_commit_time.select(backlog_deltas.alias("at", "step"))
        .filter(col("at").isNotNull())
        .groupBy(window_start("at", window_size).alias("at"))
        .agg(
            count_if(col("step") > 0).alias("appended"),
            count_if(col("step") < 0).alias("consumed"),
        )
    )
    running_backlog = RunningAggregate(F.sum, col("appended") - col("consumed"))
    timeline = accumulate_over_windows(
        materialize(window_counts), window_size, backlog=running_backlog
    )
    return timeline.withColumnRenamed("at", "window_start")


def count_hourly_overruns(
    offsets: DataFrame, interval: timedelta = defaults.INTERVAL
) -> DataFrame:
    """Summarize micro-batch durations per hour and count those exceeding the trigger `interval`.

    An overrun delays the next trigger and overstates the reported throughput. A batch is
    `unfinished`, and has no duration, unless all its partitions were committed.
    """
    is_finished = count("committed_at") == count("*")
    duration = when(
        is_finished, micros_between(F.min("started_at"), F.max("committed_at"))
    )
    duration_micros = col("micros")
    return (
        offsets.groupBy("batch_id")
        .agg(
            window_start(F.min("started_at"), HOUR).alias("hour_start"),
            duration.alias("micros"),
        )
        .groupBy("hour_start")
        .agg(
            count("*").alias("batches"),
            count_if(duration_micros.isNull()).alias("unfinished"),
            count_if(duration_micros > duration_to_micros(interval)).alias("overruns"),
            (avg(duration_micros) / MICROS_PER_SECOND).alias("avg_seconds"),
            (F.max(duration_micros) / MICROS_PER_SECOND).alias("max_seconds"),
        )
    )


def compute_logged_batch_metrics(
    messages: DataFrame, offsets: DataFrame, interval: timedelta = defaults.INTERVAL
) -> DataFrame:
    """Compute metrics for each micro-batch in an offset log, with a latency breakdown.

    Transit time runs from send to topic append, and queueing time from append to batch start.
    """
    decoded = materialize(decode_messages(messages, "sent_at"))
    consumed_messages = (
        assign_batches(decoded, offsets, "started_at")
        .filter(col("batch_id").isNotNull())
        .withColumnRenamed("started_at", "created_at")
    )
    latency_aggs = {
        "avg_transit": avg(micros_between("sent_at", "appended_at"))
        / MICROS_PER_SECOND,
        "avg_queueing": avg(micros_between("appended_at", "created_at"))
        / MICROS_PER_SECOND,
    }
    return compute_batch_metrics(
        consumed_messages, ["batch_id"], interval, **latency_aggs
    ).select(
        "batch_id",
        "record_count",
        "min_latency",
        "max_latency",
        "avg_latency",
        *latency_aggs,
        "throughput",
    )


def compute_duplicate_time_spans(messages: DataFrame) -> DataFrame:
    """Build a histogram of duplicated records by the time between their first and last append.

    `below_seconds` is the smallest power of ten greater than that span. As in the deduplicator,
    duplicates match on all six user fields and have a non-null sent_at.
    """
    span_seconds = floor_div(
        micros_between(F.min("appended_at"), F.max("appended_at")), MICROS_PER_SECOND
    )
    num_digits = when(col("span") == 0, 0).otherwise(length(col("span").cast("string")))
    return (
        decode_messages(messages)
        .filter(col("sent_at").isNotNull())
        .groupBy(*USER_FIELDS)
        .agg(count("*").alias("copies"), span_seconds.alias("span"))
        .filter(col("copies") > 1)
        .groupBy(F.pow(10, num_digits).cast("bigint").alias("below_seconds"))
        .agg(
            count("*").alias("records"), F.sum(col("copies") - 1).alias("extra_copies")
        )
    )


def profile_fields(messages: DataFrame) -> DataFrame:
    """Profile top-level fields by name and JSON type, flagging those in the consumer's schema."""
    return (
        messages.withColumn("kinds", USER_RECORD_SCHEMA.field_kinds(col("value")))
        .select("appended_at", inline_outer("kinds").alias("field_name", "json_kind"))
        .filter(col("field_name").isNotNull())
        .groupBy("field_name", "json_kind")
        .agg(
            count("*").alias("messages"),
            F.min("appended_at").alias("first_seen_at"),
            F.max("appended_at").alias("last_seen_at"),
        )
        .withColumn("in_schema", col("field_name").isin(*USER_FIELDS))
    )


def find_frequent_senders(messages: DataFrame, one_in_n: int = 1000) -> DataFrame:
    """Find emails that appear in over 1 / `one_in_n` of the messages with an email, in one pass.

    The frequent-items sketches track 20 * `one_in_n` emails, which keeps the error under a quarter
    of the threshold. Every email above the threshold is returned, and none below half of it.
    """
    max_items_tracked = lit(20 * one_in_n)
    emails = decode_messages(messages, "email", layout=TRACED_USER_RECORD_SCHEMA)
    top_k_by_salt = (
        emails.filter(col("email").isNotNull())
        .groupBy(sketch_merge_salt())
        .agg(
            count("*").alias("messages"),
            call_function(
                "approx_top_k", col("email"), max_items_tracked, max_items_tracked
            ).alias("frequent"),
        )
    )
    partial_counts, total_messages = materialize_and_observe(
        top_k_by_salt, or_zero(F.sum("messages"))
    )
    return (
        partial_counts.select(inline("frequent").alias("email", "messages"))
        .groupBy("email")
        .agg(F.sum("messages").alias("estimated_messages"))
        .filter(col("estimated_messages") > 0.75 * total_messages / one_in_n)
        .withColumn("total_messages", lit(total_messages).cast("bigint"))
    )


def _with_running_by_partition(
    messages: DataFrame, **aggregates: RunningAggregate
) -> DataFrame:
    block = position_block("msg_offset")
    return with_running_aggregates(
        messages,
        by=["partition_id"],
        order=["msg_offset"],
        block=block,
        sparse=True,
        **aggregates,
    )
