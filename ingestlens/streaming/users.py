"""Streaming queries that deduplicate records and track the latest version of each user."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when
from pyspark.sql.streaming import StreamingQuery

from ingestlens.operators.documents import get_latest_per_email
from ingestlens.operators.records import (
    decode_messages,
    with_created_at,
    select_stored_columns,
)
from ingestlens.schemas import USER_FIELDS
from ingestlens.sources.outputs import VersionedTable
from ingestlens.sources.stores import Store
from ingestlens.streaming.runner import (
    advance_state,
    batch_key,
    start_upsert_stream,
    start_stream,
)


def start_deduplicator(
    messages: DataFrame, store: Store, checkpoint: str, every: timedelta | None = None
) -> StreamingQuery:
    """Store the first occurrence of each record and drop duplicates, however late they arrive.

    Duplicates match on all six user fields. Without a `sent_at`, a new message cannot be
    distinguished from a redelivery, so such messages are always stored.

    This uses an aggregation because partial aggregation combines duplicates before the shuffle,
    whereas `dropDuplicates` would send every row of a hot key to a single task.
    """
    message_position = struct(*(name for name in messages.columns if name != "value"))
    deduplicated = (
        with_created_at(decode_messages(messages))
        .groupBy(
            *USER_FIELDS,
            when(col("sent_at").isNull(), message_position).alias("position")
        )
        .agg(
            F.min("created_at").alias("created_at"),
            F.max("created_at").alias("last_seen_at"),
        )
        .filter(col("created_at") == col("last_seen_at"))
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not store.append(
            select_stored_columns(batch_df), batch_key(batch_df, batch_id)
        ):
            advance_state(batch_df)

    return start_stream(
        deduplicated, append_batch, checkpoint, every, "update", large_state=True
    )


@dataclass(frozen=True)
class LatestUsers:
    """Upserts one row per email from a stream of stored documents. See `get_latest_per_email`."""

    folder: str

    def start(
        self, documents: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        return start_upsert_stream(
            get_latest_per_email(documents), self._table(), every, large_state=True
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self._table().read(spark)

    def _table(self) -> VersionedTable:
        return VersionedTable(
            self.folder,
            "email string, doc_id bigint, name string, age int, password string, city string, "
            "sent_at timestamp, versions bigint",
            ["email"],
        )
