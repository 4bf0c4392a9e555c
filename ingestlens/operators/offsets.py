"""Match topic messages against a consumer's offset log.

The log has one row per micro-batch and partition. next_offset is the batch's exclusive end offset,
and committed_at is null if the batch never committed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from ingestlens.operators.ordered import asof_join_forward, position_block
from ingestlens.operators.reuse import join_lookup


def get_partition_offsets(offsets: DataFrame) -> DataFrame:
    """Return each partition's highest `committed_offset` and uncommitted `planned_offset`."""
    is_committed = col("committed_at").isNotNull()
    return offsets.groupBy("partition_id").agg(
        F.max(when(is_committed, col("next_offset"))).alias("committed_offset"),
        F.max(when(~is_committed, col("next_offset"))).alias("planned_offset"),
    )


def with_partition_offsets(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Join messages to `get_partition_offsets`; offsets are null for partitions not in the log."""
    return join_lookup(
        messages, get_partition_offsets(offsets), ["partition_id"], "left"
    )


def is_pending() -> Column:
    """Return whether a message from `with_partition_offsets` is past all committed batches."""
    committed_offset = col("committed_offset")
    return committed_offset.isNull() | (col("msg_offset") >= committed_offset)


def get_pending_messages(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Return pending messages, flagging those read by an uncommitted batch as `replayed`."""
    is_replayed = coalesce(col("planned_offset") > col("msg_offset"), lit(False))
    return (
        with_partition_offsets(messages, offsets)
        .filter(is_pending())
        .select(*messages.columns, is_replayed.alias("replayed"))
    )


def assign_batches(messages: DataFrame, offsets: DataFrame, time_col: str) -> DataFrame:
    """Add the `batch_id` and `time_col` of the batch that read each message, if any."""
    batch_ends = offsets.select(
        "partition_id", col("next_offset").alias("msg_offset"), "batch_id", time_col
    )
    matched = asof_join_forward(
        messages,
        batch_ends,
        by=["partition_id"],
        on="msg_offset",
        strictly=True,
        block=position_block("msg_offset"),
        sparse=True,
    )
    return matched.select(*messages.columns, "next.batch_id", f"next.{time_col}")
