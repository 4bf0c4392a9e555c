"""Snapshot a pipeline run's outputs as tables for the plans to analyze."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from ingestlens.jobs.pipeline import Pipeline
from ingestlens.operators.metrics import decode_reports
from ingestlens.operators.ordered import RunningAggregate, with_running_aggregates
from ingestlens.operators.reuse import join_lookup, materialize
from ingestlens.operators.shards import is_success_marker, is_shard
from ingestlens.sources import volume
from ingestlens.sources.files import Folder
from ingestlens.sources.outputs import parquet_writer
from ingestlens.sources.tables import select_declared_columns

# Placeholder for reports without a batch_id and documents whose batch has not been reported yet.
UNKNOWN_BATCH_ID = -1


def capture_run(
    spark: SparkSession, pipeline: Pipeline, target: str, volume_root: str | None = None
) -> list[str]:
    """Write a run's topics, store and notices, and a volume's committed shards, to `target`.

    `target` must be empty. Stop the run first to get a consistent snapshot across tables. Returns
    the table names.
    """
    folder = Folder(spark, target)
    folder.require_empty("a capture")
    reports = decode_reports(
        pipeline.consumer.metrics.read(spark), "batch_id", "batch_time"
    )
    reports = reports.fillna(UNKNOWN_BATCH_ID, "batch_id")
    tables = {
        "user_messages": _with_cumulative_offsets(pipeline.gateway.topic.read(spark)),
        "stored_users": _with_document_and_batch_ids(
            pipeline.consumer.store.read(spark), reports
        ),
        "ingest_notices": pipeline.gateway.notices.read(spark),
        "metric_messages": reports.withColumnRenamed("appended_at", "arrived_at"),
        **(_build_shard_tables(spark, volume_root) if volume_root else {}),
    }
    for name, df in tables.items():
        folder.write_once(
            f"{name}.parquet", parquet_writer(select_declared_columns(df, name)).save
        )
    return list(tables)


def _with_cumulative_offsets(messages: DataFrame) -> DataFrame:
    """Convert a file topic's segment-relative offsets to cumulative offsets per partition."""
    if "segment" not in messages.columns:
        return messages
    keys = ["partition_id", "segment"]
    segments = messages.groupBy(*keys).agg(
        F.min("appended_at").alias("first_at"), count("*").alias("size")
    )
    end_offsets = with_running_aggregates(
        segments,
        by=["partition_id"],
        order=["first_at", "segment"],
        end=RunningAggregate(F.sum, "size"),
    )
    offset = col("end") - col("size") + col("msg_offset")
    return join_lookup(messages, end_offsets, keys).withColumn("msg_offset", offset)


def _with_document_and_batch_ids(documents: DataFrame, reports: DataFrame) -> DataFrame:
    """Add doc_id and batch_id. In wall-clock runs, created_at matches the report's batch_time."""
    batches = reports.groupBy(col("batch_time").alias("created_at")).agg(
        F.min("batch_id").alias("batch_id")
    )
    return (
        join_lookup(documents, batches, ["created_at"], "left")
        .fillna(UNKNOWN_BATCH_ID, "batch_id")
        .withColumn("doc_id", monotonically_increasing_id())
    )


def _build_shard_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    files = materialize(
        volume.list_files(spark, volume.list_committed_folders(spark, root))
    )
    if files.filter(is_shard()).isEmpty():
        raise FileNotFoundError(f"there are no committed shards in {root}")
    shards, lines = volume.read_long_shards(spark, files.filter(is_shard()))
    markers = files.filter(is_success_marker()).withColumns(
        {"modified_at": current_timestamp(), "readable": lit(True)}
    )
    file_id_hash = xxhash64("file_id")
    return {
        "shard_files": shards.unionByName(markers).withColumn("file_id", file_id_hash),
        "shard_lines": lines.withColumn("file_id", file_id_hash),
    }
