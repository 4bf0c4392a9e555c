"""A file-backed message queue that a file stream consumes oldest first, in full batches."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    get,
    lit,
    lpad,
    pmod,
    sort_array,
    struct,
    when,
)

from ingestlens.functions.columns import floor_div
from ingestlens.operators.ordered import with_global_row_number
from ingestlens.operators.reuse import MAX_BROADCAST_ROWS, materialize_and_observe
from ingestlens.schemas import MESSAGE_SCHEMA
from ingestlens.sources.files import Folder
from ingestlens.sources.outputs import AppendOnlyLog, parquet_writer
from ingestlens.sources.topics import files_per_batch

_POSITION_COLUMNS = ["partition_id", "msg_offset"]
_SORT_COLUMNS = ["appended_at", *_POSITION_COLUMNS]


@dataclass(frozen=True)
class PagedQueue:
    """A queue with a fixed number of files per page, so `maxFilesPerTrigger` reads exactly one page.

    With up to `most_bounds` segment files, each task receives every segment's lower bound and
    assigns messages by binary search. With more, segments are assigned by a join on message position.
    """

    path: str
    most_bounds: int = MAX_BROADCAST_ROWS

    def add_new(self, messages: DataFrame, page_size: int) -> bool:
        """Enqueue the `messages` that have not been enqueued before. Return whether there were any.

        Only the keys are sorted and numbered. The values are shuffled directly to their files.
        """
        spark = messages.sparkSession
        log = AppendOnlyLog(self.path, MESSAGE_SCHEMA)
        if num_appends := log.appends(spark):
            messages = messages.join(log.read(spark), _POSITION_COLUMNS, "left_anti")

        def get_segment(index: Column) -> Column:
            files_per_page = files_per_batch(page_size)
            file_index = floor_div(
                pmod(index, lit(page_size)) * files_per_page, page_size
            )
            return floor_div(index, page_size) * files_per_page + file_index

        keys = with_global_row_number(
            messages.select(*_SORT_COLUMNS), "place", _SORT_COLUMNS
        )
        keys = keys.withColumn("segment", get_segment(col("place") - 1))
        lower_bounds = keys.filter(col("segment") != get_segment(col("place") - 2))
        lower_bounds, num_segments = materialize_and_observe(
            lower_bounds.select(*_SORT_COLUMNS), count("*")
        )
        if not num_segments:
            return False
        if num_segments <= self.most_bounds:
            segmented = _assign_segments(messages, lower_bounds, num_segments)
        else:
            segmented = messages.join(
                keys.select(*_POSITION_COLUMNS, "segment"), _POSITION_COLUMNS
            )

        def write_segments(staging_path: str) -> None:
            num_tasks = min(
                num_segments, int(spark.conf.get("spark.sql.shuffle.partitions"))
            )
            partitioned = segmented.repartitionById(
                num_tasks, (col("segment") % num_tasks).cast("int")
            )
            padded = partitioned.withColumn(
                "segment", lpad(col("segment").cast("string"), 12, "0")
            )
            parquet_writer(padded).save(staging_path, partitionBy="segment")
            Folder(spark, staging_path).date_by_path("segment=*/part-*")

        return Folder(spark, self.path).write_once(
            f"entry={num_appends:09}-{page_size}", write_segments
        )

    def page_size(self, spark: SparkSession) -> int | None:
        """Return the page size of the latest append, or None if there is none."""
        entries = Folder(spark, self.path).names("entry=*")
        return int(entries[-1].partition("-")[2]) if entries else None

    def stream(self, spark: SparkSession, batch_size: int | None = None) -> DataFrame:
        """Stream one page per micro-batch. Each append must be consumed before the next is made."""
        if batch_size is None or batch_size != self.page_size(spark):
            raise ValueError(
                f"the pages in {self.path} do not hold {batch_size} messages"
            )
        return AppendOnlyLog(self.path, MESSAGE_SCHEMA).stream(
            spark, files_per_batch(batch_size)
        )


def _assign_segments(
    messages: DataFrame, lower_bounds: DataFrame, num_segments: int
) -> DataFrame:
    """Add `segment` by binary search for the last lower bound at or below each message's key."""

    def advance(index: Column, step: Column) -> Column:
        can_advance = get("bounds", index + step) <= struct(*_SORT_COLUMNS)
        return when(can_advance, index + step).otherwise(index)

    bounds = lower_bounds.agg(sort_array(collect_list(struct(*_SORT_COLUMNS)))).scalar()
    steps = lit([2**power for power in reversed(range(num_segments.bit_length()))])
    with_bounds = messages.withColumn("bounds", bounds)
    return with_bounds.withColumn("segment", aggregate(steps, lit(0), advance)).drop(
        "bounds"
    )
