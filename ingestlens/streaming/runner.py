"""Helpers for starting streaming queries with exactly-once writes."""

import time
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ingestlens.session import (
    SHUFFLE_PARTITIONS_KEY,
    default_settings,
    get_min_partitions,
)
from ingestlens.sources.files import Folder
from ingestlens.sources.outputs import VersionedTable

# Keep state on executor disks instead of the heap, and checkpoint only the changes.
_LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_LOCAL_CHECKPOINT_CONF = {
    # On a mounted file system, the default manager spawns subprocesses for every file rename.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
    # Hadoop already checksums local files, and a second checksum costs four threads per store.
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

# Compact less often than the default of every 10 batches: it rewrites every file name read so far.
_LOG_COMPACTION_CONF = {"spark.sql.streaming.fileSource.log.compactInterval": "100"}

_POLL_SECONDS = 0.005


def start_stream(
    stream_df: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    every: timedelta | None,
    output_mode: str = "append",
    large_state: bool = False,
) -> StreamingQuery:
    """Start a streaming query that calls `handle_batch` on each micro-batch.

    The query triggers at the `every` interval until stopped. If `every` is None, it processes the
    currently available input and then terminates.
    """
    trigger = (
        {"availableNow": True}
        if every is None
        else {"processingTime": f"{every // timedelta(milliseconds=1)} milliseconds"}
    )
    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(handle_batch)
    settings = {
        # Each partition has its own state stores, which adaptive execution cannot coalesce.
        SHUFFLE_PARTITIONS_KEY: str(get_min_partitions(stream_df.sparkSession)),
        **_LOG_COMPACTION_CONF,
        **(_LARGE_STATE_CONF if large_state else {}),
        **(
            _LOCAL_CHECKPOINT_CONF
            if Folder(stream_df.sparkSession, checkpoint).is_local()
            else {}
        ),
    }
    with default_settings(stream_df.sparkSession, settings):
        query = writer.trigger(**trigger).start(checkpointLocation=checkpoint)
        # Sources initialize after `start` returns and read their settings from this session.
        while query.isActive and query.status["message"].startswith("Initializing"):
            time.sleep(_POLL_SECONDS)
    return query


def batch_key(batch_df: DataFrame, batch_id: int) -> str:
    """Return an idempotency key for the current micro-batch that is stable across replays.

    Batch IDs restart with each new checkpoint, so the key includes the query ID.
    """
    query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    if query_id is None:
        raise RuntimeError(
            "a batch key exists only while a streaming query handles the batch"
        )
    return f"{query_id}-{batch_id}"


def advance_state(batch_df: DataFrame) -> None:
    """Write a replayed micro-batch whose output already exists to the no-op sink.

    Spark commits a batch's state only if the batch is executed.
    """
    batch_df.write.save(format="noop", mode="append")


def start_upsert_stream(
    aggregates: DataFrame,
    table: VersionedTable,
    every: timedelta | None,
    large_state: bool = False,
) -> StreamingQuery:
    """Keep `table` in sync with a streaming aggregation, writing only the changed rows."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_fn = table.upsert if table.key else table.replace
        if not write_fn(batch_df, batch_id):
            advance_state(batch_df)

    output_mode = "update" if table.key else "complete"
    return start_stream(
        aggregates, write_batch, table.checkpoint, every, output_mode, large_state
    )
