"""Analytics plans for the record topic."""

from pyspark.sql import DataFrame, SparkSession

from ingestlens.analytics import capacity, topic
from ingestlens.session import new_work_folder
from ingestlens.sources.tables import read_table, stream_table
from ingestlens.streaming.traffic import SendRate


def partition_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily partition skew in messages and bytes.

    Messages have no key and should be evenly distributed; the largest partition is the consumer's
    bottleneck. Returns one row per day and partition, where a `load_ratio` of 1 is an even share.
    """
    return topic.compute_daily_partition_skew(
        read_table(spark, data_dir, "user_messages")
    )


def partition_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute consumer lag per partition.

    Each row has a partition's end and committed offsets, and the count, bytes and oldest timestamp
    of the messages between them. Uncommitted batches do not count as progress.
    """
    return topic.compute_consumer_lag(
        read_table(spark, data_dir, "user_messages"),
        read_table(spark, data_dir, "consumer_offsets"),
    )


def topic_backlog_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the actual topic backlog per minute.

    Dashboard lag relies on notices and reports, which can be lost or duplicated; this counts the
    messages directly. Returns one row per minute with the messages appended and consumed, and the
    `backlog` at the end of that minute.
    """
    return topic.compute_backlog_timeline(
        read_table(spark, data_dir, "user_messages"),
        read_table(spark, data_dir, "consumer_offsets"),
    )


def batch_overruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the micro-batches per hour that exceeded the consumer's trigger interval.

    A consumer that overruns is falling behind even if its reported throughput looks healthy.
    Returns one row per hour with total, unfinished and overrunning batch counts, and durations.
    """
    return topic.count_hourly_overruns(read_table(spark, data_dir, "consumer_offsets"))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing offsets, which may indicate message loss.

    Returns one row per gap between consecutive messages in a partition: its first and last offset,
    its length, and the append times of the messages before and after it.
    """
    return topic.find_missing_offsets(read_table(spark, data_dir, "user_messages"))


def out_of_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the frequency and lateness of out-of-order messages per partition.

    A message is `behind` if an earlier offset has a later sent_at. Each row has a partition's
    counts and its maximum and mean lateness in seconds, which indicate the delay that a watermark
    on sent_at would have to allow.
    """
    return topic.count_out_of_order_messages(
        read_table(spark, data_dir, "user_messages", spread=True)
    )


def replay_recorded_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the consumer's micro-batches, splitting latency into transit and queueing time.

    The offset log maps each message to its batch. Returns one row per batch with the standard
    metrics, the mean time from sender to topic (`avg_transit`) and the mean wait in the topic
    (`avg_queueing`), which show whether latency arises on the producer or the consumer side.
    """
    return topic.compute_logged_batch_metrics(
        read_table(spark, data_dir, "user_messages", spread=True),
        read_table(spark, data_dir, "consumer_offsets"),
    )


def duplicate_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the time span over which duplicates of a record reach the topic.

    This determines how long deduplication state must be retained. Returns one row per span bucket
    (below 1, 10, 100 or more seconds) with its counts of duplicated records and extra copies.
    """
    return topic.compute_duplicate_time_spans(
        read_table(spark, data_dir, "user_messages", spread=True)
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and types that senders actually use, to detect schema drift.

    The consumer's fixed schema silently drops unknown fields and incompatible values. Returns one
    row per top-level field name and JSON type, with how often and when it was seen, and whether the
    field is in the schema.
    """
    return topic.profile_fields(
        read_table(spark, data_dir, "user_messages", spread=True)
    )


def frequent_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the topic's heavy-hitter accounts, with approximate message counts.

    Surfaces health checks and stuck clients. Returns every email that appears in more than 0.1% of
    the messages with an email. The count error is at most half that threshold.
    """
    return topic.find_frequent_senders(read_table(spark, data_dir, "user_messages"))


def trigger_interval_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate consuming the topic with different trigger intervals.

    A longer interval gives fewer, larger batches and a longer wait. Returns one row each for 0.5,
    2, 10 and 60 seconds, with the batch count and size, the mean wait and the peak throughput.
    """
    return capacity.simulate_trigger_intervals(
        read_table(spark, data_dir, "user_messages")
    )


def send_rate_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the offered load from the record stream in sliding windows over send time.

    Windows are one minute long and slide every ten seconds. Each row has the record count, rate,
    and number that took over a minute to reach the topic. Late records update their windows.
    """
    send_rate = SendRate(new_work_folder(spark, "send-rate"))
    send_rate.start(
        stream_table(spark, data_dir, "user_messages", spread=True)
    ).awaitTermination()
    return send_rate.read(spark)
