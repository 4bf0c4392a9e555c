"""Exactly-once dispatch of shards as their folders are committed."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, pmod, sequence, xxhash64
from pyspark.sql.streaming import StreamingQuery

from ingestlens import defaults
from ingestlens.jobs.dispatch import Outbox, dispatch_listed
from ingestlens.operators.reuse import materialize_and_observe
from ingestlens.operators.shards import is_success_marker, is_shard
from ingestlens.sources import volume
from ingestlens.sources.outputs import AppendOnlyLog
from ingestlens.streaming.runner import batch_key, start_stream

# Salt the join key with this many buckets to spread a large folder's state across tasks.
_NUM_STATE_BUCKETS = 16


def start_dispatcher(
    files: DataFrame,
    send_shards: Callable[[DataFrame, str], None],
    checkpoint: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Pass each shard in the `files` stream to `send_shards` once its folder has a success marker.

    Shards and markers may arrive in any order; `checkpoint` tracks pending and dispatched ones.
    `send_shards` receives the shards and an idempotency key for its writes, which stays the same
    when a batch is replayed after a crash.
    """
    salt = pmod(xxhash64("file_id"), lit(_NUM_STATE_BUCKETS)).cast("int")
    shards = files.filter(is_shard()).withColumn("lane", salt)
    markers = (
        files.filter(is_success_marker())
        .select(
            "folder",
            explode(sequence(lit(0), lit(_NUM_STATE_BUCKETS - 1))).alias("lane"),
        )
        .dropDuplicates(["folder", "lane"])
    )

    def dispatch_batch(batch_df: DataFrame, batch_id: int) -> None:
        ready_shards, count = materialize_and_observe(batch_df, F.count("*"))
        if count:
            send_shards(ready_shards, batch_key(batch_df, batch_id))

    committed_shards = shards.join(markers, ["folder", "lane"]).drop("lane")
    return start_stream(committed_shards, dispatch_batch, checkpoint, every)


class VolumeWatcher:
    """Records a volume's committed files in an outbox log, as file streams skip success markers.

    The first poll does a full listing. Later polls list only the folders that have changed.
    """

    def __init__(self, root: str, outbox: Outbox) -> None:
        self.root = root
        self.seen = AppendOnlyLog(
            f"{outbox.folder}/seen_files", volume.FILE_LISTING_SCHEMA
        )
        self._settled = {}

    def poll(self, spark: SparkSession) -> None:
        changed_folders, stable_folders = volume.list_changed_folders(
            spark, self.root, self._settled
        )
        if changed_folders:
            listed_files = volume.list_files(spark, changed_folders)
            unseen_files = listed_files.join(
                self.seen.read(spark), "file_id", "left_anti"
            )
            new_files, count = materialize_and_observe(unseen_files, F.count("*"))
            if count:
                self.seen.append(new_files)
        self._settled = stable_folders

    def feed(
        self,
        spark: SparkSession,
        start_query: Callable[[DataFrame], StreamingQuery],
        every: timedelta | None = None,
    ) -> None:
        """Poll once, run `start_query` on the stream of files, and wait for it to terminate.

        If `every` is set, keep polling at that interval while the query runs.
        """
        self.poll(spark)
        query = start_query(self.seen.stream(spark))
        try:
            while every is not None and not query.awaitTermination(
                every.total_seconds()
            ):
                self.poll(spark)
            query.awaitTermination()
        finally:
            query.stop()


def dispatch_new_shards(
    spark: SparkSession,
    root: str,
    outbox: Outbox,
    size: int = defaults.ENVELOPE_SIZE,
    clock: Column | None = None,
    every: timedelta | None = None,
) -> None:
    """Dispatch shards committed since the last call. If `every` is set, run until interrupted."""

    def start_query(files: DataFrame) -> StreamingQuery:
        return start_volume_dispatcher(files, outbox, size, clock, every)

    VolumeWatcher(root, outbox).feed(spark, start_query, every)


def start_volume_dispatcher(
    files: DataFrame,
    outbox: Outbox,
    size: int = defaults.ENVELOPE_SIZE,
    clock: Column | None = None,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Start a query that dispatches the shards in the `files` discovered by a `VolumeWatcher`."""

    def send_shards(shards: DataFrame, idempotency_key: str) -> None:
        # Use the outer session: the micro-batch session has no adaptive execution to handle skew.
        dispatch_listed(
            files.sparkSession, shards, outbox, size, clock, idempotency_key
        )

    return start_dispatcher(files, send_shards, f"{outbox.folder}/checkpoint", every)
