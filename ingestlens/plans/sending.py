"""Plans for the generator and the dispatcher."""

from pyspark.sql import DataFrame, SparkSession

from ingestlens.analytics.capacity import simulate_envelope_sizes
from ingestlens.jobs.dispatch import Outbox, dispatch, generate_shards
from ingestlens.operators.shards import (
    order_shards_for_dispatch,
    validate_lines,
    split_by_validity,
    summarize_uncommitted_folders,
)
from ingestlens.plans.inputs import read_shard_lines, replay_dispatch
from ingestlens.session import new_work_folder
from ingestlens.sources.delivery import deliver, recorded_gateway, unreliable_service
from ingestlens.sources.outputs import save_table
from ingestlens.sources.tables import read_table, stream_table
from ingestlens.streaming.courier import EnvelopeSender
from ingestlens.streaming.dispatcher import start_dispatcher


def generate_user_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one synthetic user per topic message, write them to shards, and read them back.

    Produces a test load of the same size as the captured traffic. Users are written to 100 JSON
    Lines shards with a success marker. Returns one row per user: name, age, email, password and
    city. The data is deterministic for a given seed, so tests are reproducible.
    """
    row_count = read_table(spark, data_dir, "user_messages").count()
    return generate_shards(spark, new_work_folder(spark, "shards"), row_count)


def committed_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the committed shards in dispatch order.

    A shard is a part-* file, and is committed once its own folder contains a _SUCCESS marker. Each
    row has a shard's `ordinal` by file name within that folder and its `line_count`. Empty and
    unreadable shards are included, since they indicate generator problems.
    """
    return order_shards_for_dispatch(
        read_table(spark, data_dir, "shard_files"),
        read_table(spark, data_dir, "shard_lines"),
    )


def uncommitted_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find load runs that wrote shards but no success marker, and so will not be dispatched.

    These records are silently lost. Returns one row per folder with its shard count, line count and
    last write time, which distinguishes a failed run from one still in progress.
    """
    return summarize_uncommitted_folders(
        read_table(spark, data_dir, "shard_files"),
        read_table(spark, data_dir, "shard_lines"),
    )


def envelope_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate batching the committed shards with different envelope sizes.

    Returns one row each for 100, 500, 2,000 and 10,000 records: the request count, how many are
    full, their mean size, and the maximum bytes, for comparison with the gateway's limit.
    """
    return simulate_envelope_sizes(read_shard_lines(spark, data_dir))


def quarantine_shard_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lines that dispatch skips to a quarantine table, with their rejection reasons.

    Only lines consisting of exactly one JSON object are sent. All other lines of committed,
    readable shards are stored unchanged and labelled `blank`, `not_object` or `not_json`, so that
    they can be inspected and fixed.
    """
    _, rejected = split_by_validity(validate_lines(read_shard_lines(spark, data_dir)))
    return save_table(rejected, new_work_folder(spark, "rejected-lines"))


def dispatch_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch the committed shards into envelopes, using `modified_at` as the send time.

    Valid lines get a sent_at and are batched 500 at a time, in line order and never across shards.
    Invalid lines and unreadable shards go to side outputs. Returns the outbox: one row per
    envelope, with its line range and JSON `body`.
    """
    return replay_dispatch(spark, data_dir).envelopes.read(spark)


def dispatch_shards_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dispatch shards as they and their success markers arrive, and summarize the results.

    The stream tracks which shards await a marker and which were sent, so each is dispatched exactly
    once regardless of arrival order or restarts. Returns one row per shard with its counts of
    accepted lines, rejected lines and envelopes.
    """
    outbox = Outbox(new_work_folder(spark, "outbox"), id_type="bigint")
    files = stream_table(spark, data_dir, "shard_files")
    lines = read_table(spark, data_dir, "shard_lines")

    def dispatch_batch(shards: DataFrame, key: str) -> None:
        dispatch(shards, lines, outbox, key=key)

    start_dispatcher(
        files, dispatch_batch, f"{outbox.folder}/checkpoint"
    ).awaitTermination()
    return outbox.summary(spark)


def deliver_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post every captured request body to a stub gateway, and log each outcome.

    An offline dry run of delivery: the stub responds according to the broker's state when the
    request was captured. Each task keeps ten requests in flight and continues after failures.
    Returns one row per envelope with its size in bytes, HTTP status and error message.
    """
    envelopes = read_table(spark, data_dir, "gateway_requests").select(
        "request_id", "body", "broker_ok"
    )
    return deliver(envelopes, recorded_gateway, new_work_folder(spark, "outcomes"))


def deliver_shards_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post shards to a stub service as they and their success markers arrive, and log each outcome.

    A dry run of streaming delivery: the stub rejects or drops some envelopes, and the stream
    continues after those failures. Returns one row per envelope with its first line number, record
    count, HTTP status if a response was received, and send timestamp.
    """
    sender = EnvelopeSender(
        Outbox(new_work_folder(spark, "outbox"), id_type="bigint"), unreliable_service
    )
    files = stream_table(spark, data_dir, "shard_files")
    sender.start(files, read_table(spark, data_dir, "shard_lines")).awaitTermination()
    return sender.outcomes.read(spark).select(
        "file_id", "chunk_no", "first_line_no", "record_count", "status", "sent_at"
    )
