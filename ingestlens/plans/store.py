"""Plans that measure, audit and repair the user store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ingestlens.analytics import latency, store
from ingestlens.jobs import repairs
from ingestlens.jobs.dispatch import Outbox
from ingestlens.operators.metrics import compute_batch_metrics
from ingestlens.operators.records import encode_messages
from ingestlens.plans.inputs import read_shard_lines, read_shards
from ingestlens.session import new_work_folder
from ingestlens.sources.tables import read_table, stream_table
from ingestlens.sources.topics import FileTopic
from ingestlens.streaming.consumer import replay_clock
from ingestlens.streaming.users import LatestUsers


def batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the record count, latency and throughput of each stored micro-batch.

    Latency is created_at minus sent_at, in seconds. Documents without sent_at are counted but
    excluded from latency. Throughput is the count divided by the two-second trigger interval, as
    the consumer reports it; see `measured_throughput` for the rate over actual elapsed time.
    """
    return compute_batch_metrics(_read_documents(spark, data_dir), ["batch_id"])


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact median and tail latency per hour.

    Unlike minimum, mean and maximum, percentiles are robust to a few skewed clocks. Returns one row
    per hour with its document count, the number with a latency, and p50, p95 and p99 in seconds.
    """
    return latency.compute_hourly_percentiles(_read_documents(spark, data_dir))


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate latency quantiles per day and over the whole store.

    For histories too large for more than one pass. Each day, and the period `all`, has rows for
    `per_mille` 500, 900, 990 and 999, with a rank error of at most 0.05%.
    """
    return latency.compute_approximate_quantiles(_read_documents(spark, data_dir))


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily share of records stored within one, two, four or more trigger intervals.

    Returns one row per day and latency bucket (upper bound `below_seconds`), with its document
    count and cumulative share of the day. Bucket 0 holds negative latencies caused by clock skew.
    """
    return latency.compute_daily_histogram(_read_documents(spark, data_dir))


def slowest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten slowest records per hour, with their batch's mean latency.

    A record far above its batch's mean was delayed in transit; one close to the mean queued with
    the rest of the batch. Rows are ranked by `place`, starting at 1 for the slowest.
    """
    return latency.find_slowest_per_hour(_read_documents(spark, data_dir))


def validate_stored_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored user fields that fall outside the generator's value domains.

    No stage validates field values, so external and corrupt records reach the store. Each row
    identifies a document, a field, and whether the value is `missing` or `invalid`. A sent_at later
    than created_at is invalid.
    """
    return store.find_rule_violations(_read_documents(spark, data_dir))


def user_distribution_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether stored ages and cities still follow the generator's uniform distribution.

    Non-random data loss and external traffic skew the distribution. The rows `age`, `city` and
    `age_city` each give a chi-square statistic; one far above its degrees of freedom suggests skew.
    """
    return store.compute_uniformity_statistics(_read_documents(spark, data_dir))


def users_by_city_and_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents and distinct users by city and age decade, with subtotals.

    Counts come from the store rather than from reports. `grain` marks each row as city and decade,
    city, decade or grand total, so a null city cannot be mistaken for a subtotal.
    """
    return store.count_by_city_and_age(_read_documents(spark, data_dir))


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly and cumulative distinct user counts.

    Duplicates explain the gap between documents and users. Returns one row per hour with its exact
    document count and sketch-based hourly and cumulative distinct emails, accurate to about 1%.
    """
    return store.estimate_hourly_distinct_users(_read_documents(spark, data_dir))


def reconcile_shards_with_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records per shard that were lost, stored once or duplicated.

    An end-to-end delivery audit. Each accepted line is matched to the store on email and password,
    and is `untraceable` if either is missing.
    """
    return store.audit_delivery(
        read_shard_lines(spark, data_dir), _read_documents(spark, data_dir)
    )


def load_run_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize delivery completeness and end-to-end latency per load run.

    Dashboard latency starts when a record is sent, so it excludes the wait for a worker. Returns
    one row per folder with the seconds from writing a shard to storing its records.
    """
    return store.summarize_delivery_by_run(
        read_shard_lines(spark, data_dir),
        read_shards(spark, data_dir),
        _read_documents(spark, data_dir),
    )


def redeliver_lost_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch the shard records that never reached the store into new envelopes.

    Repairs the losses found by `reconcile_shards_with_store`. Each missing record is written to an
    outbox once, with a new send time. Returns the resent lines with their envelope and position.
    """
    outbox = Outbox(new_work_folder(spark, "outbox"), id_type="bigint")
    lines = read_shard_lines(spark, data_dir)
    return repairs.redeliver_lost(lines, _read_documents(spark, data_dir), outbox)


def compact_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the store without the duplicates caused by replayed batches.

    Documents with a sent_at are deduplicated on all six user fields, keeping the earliest. Returns
    the new table, in which `copies` is the number of original documents each row represents.
    """
    return repairs.write_deduplicated(
        _read_documents(spark, data_dir), new_work_folder(spark, "compacted")
    )


def archive_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the store, partitioned by day and sorted by time, and return the archive.

    The consumer adds small files every two seconds, which progressively slows listing and scanning.
    The archive compacts all documents into a few large files, and filters on `stored_on` benefit
    from partition pruning.
    """
    return repairs.archive(
        _read_documents(spark, data_dir), new_work_folder(spark, "archive")
    )


def merge_new_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the record topic into a copy of the store, inserting only missing records.

    This makes reloading a topic idempotent. The merge key is email and password, and messages
    missing either are quarantined. Returns all documents, with new ones flagged as `inserted`.
    """
    messages = read_table(spark, data_dir, "user_messages", spread=True)
    folder = new_work_folder(spark, "merged")
    return repairs.merge_topic(
        messages, _read_documents(spark, data_dir), folder, replay_clock()
    )


def republish_stored_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a record topic from the store, and return each document's message.

    Use this when a topic was lost or a new consumer needs the history. Each `value` is the compact
    JSON of a document's six user fields, and round-trips losslessly.
    """
    topic = FileTopic(new_work_folder(spark, "records"), headers="doc_id bigint")
    topic.publish(encode_messages(_read_documents(spark, data_dir), "doc_id"))
    return topic.read(spark).select("doc_id", col("value").cast("string"))


def upsert_latest_users_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the store and upsert the latest document per email into a table.

    The store is append-only, so this table provides each user's current state. It keeps the most
    recently sent document regardless of read order, and `versions` counts all documents per email.
    """
    latest_users = LatestUsers(new_work_folder(spark, "latest-users"))
    latest_users.start(stream_table(spark, data_dir, "stored_users")).awaitTermination()
    return latest_users.read(spark)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_users")
