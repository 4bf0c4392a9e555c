"""Shared readers that decode the captured tables into plan inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ingestlens.jobs.dispatch import Outbox, dispatch
from ingestlens.operators.metrics import deduplicate_reports, decode_valid_reports
from ingestlens.operators.shards import filter_committed_shards, get_readable_lines
from ingestlens.session import prepare, new_work_folder
from ingestlens.sources.tables import read_table, stream_table, table_glob
from ingestlens.sources.topics import MessageSource, RecordedTopic


def read_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the committed shards."""
    return filter_committed_shards(read_table(spark, data_dir, "shard_files"))


def read_shard_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of the committed, readable shards."""
    lines = read_table(spark, data_dir, "shard_lines")
    return get_readable_lines(read_shards(spark, data_dir), lines)


def replay_dispatch(spark: SparkSession, data_dir: str) -> Outbox:
    """Dispatch the committed shards to a new outbox, using `modified_at` as the send time."""
    outbox = Outbox(new_work_folder(spark, "outbox"), id_type="bigint")
    lines = read_table(spark, data_dir, "shard_lines")
    dispatch(read_shards(spark, data_dir), lines, outbox, clock=col("modified_at"))
    return outbox


def read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all valid metrics messages, including duplicates and replays."""
    return decode_valid_reports(read_table(spark, data_dir, "metric_messages"))


def stream_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming equivalent of `read_reports`."""
    return decode_valid_reports(stream_table(spark, data_dir, "metric_messages"))


def read_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the deduplicated reports, keeping the first for each micro-batch."""
    return deduplicate_reports(read_reports(spark, data_dir))


def replay_topic(
    spark: SparkSession, data_dir: str, max_batch_size: int
) -> MessageSource:
    """Return the record topic as a streaming source with up to `max_batch_size` messages per batch."""
    path_glob = table_glob(data_dir, "user_messages")
    return RecordedTopic.fitted(
        prepare(spark), path_glob, max_batch_size, new_work_folder(spark, "records")
    )
