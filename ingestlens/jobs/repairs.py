"""Jobs that repair a store after data loss, replays and interruptions. Each is safe to rerun."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, current_timestamp, lit, xxhash64

from ingestlens import defaults
from ingestlens.functions.times import wall_clock_timestamp, utc_date
from ingestlens.functions.wire import USER_RECORD_SCHEMA
from ingestlens.jobs.dispatch import Outbox
from ingestlens.jobs.gateway import Gateway
from ingestlens.operators.documents import (
    IDENTITY_COLUMNS,
    find_missing_records,
    has_identity,
    find_lost_record_positions,
    deduplicate_documents,
)
from ingestlens.operators.gateway import is_accepted, find_unpublished_requests
from ingestlens.operators.offsets import get_pending_messages
from ingestlens.operators.records import (
    decode_messages,
    with_created_at,
    select_stored_columns,
    with_parsed_record,
)
from ingestlens.operators.reuse import join_lookup, materialize
from ingestlens.operators.shards import assign_envelope_slots, pack_envelopes
from ingestlens.schemas import DOCUMENT_SCHEMA, OFFSET_SCHEMA
from ingestlens.session import run_concurrently
from ingestlens.sources.outputs import AppendOnlyLog, save_table


def redeliver_lost(
    lines: DataFrame,
    documents: DataFrame,
    outbox: Outbox,
    size: int = defaults.ENVELOPE_SIZE,
    clock: Column | None = None,
) -> DataFrame:
    """Pack shard records missing from the store into new envelopes with a new send time.

    Duplicate records are resent once, using the first occurrence. Returns the resent lines with
    their envelope number (chunk_no) and position in it (pos). Missing lines are found using only
    identity and position columns, and the text is then fetched for just those lines.
    """
    slots = assign_envelope_slots(
        materialize(find_lost_record_positions(lines, documents)), size
    )
    missing_lines = join_lookup(lines, slots.drop("email"), ["file_id", "line_no"])
    packed = pack_envelopes(
        missing_lines, wall_clock_timestamp() if clock is None else clock
    )
    outbox.envelopes.append(packed.drop("line_no", "line", "reason"))
    return slots.select("file_id", "line_no", "email", "chunk_no", "pos")


def retry_failed(requests: DataFrame, gateway: Gateway) -> None:
    """Republish logged envelopes that were lost to broker failures, using `gateway`.

    Producers never retry on their own. Envelopes already published under any request_id, or since
    accepted by this gateway, are skipped.
    """
    accepted = gateway.acknowledgements.read(requests.sparkSession).filter(
        is_accepted()
    )
    unpublished = find_unpublished_requests(requests, gateway.max_bytes).join(
        accepted, "request_id", "left_anti"
    )
    gateway.ingest_now(materialize(unpublished.select("request_id", "body")))


def write_deduplicated(documents: DataFrame, target: str) -> DataFrame:
    """Deduplicate `documents`, save them as the table `target`, and read it back."""
    return save_table(deduplicate_documents(documents), target)


def archive(documents: DataFrame, target: str) -> DataFrame:
    """Save `documents` sorted by created_at as the table `target`, and read it back.

    A consumer writes small files every few seconds. The archive is partitioned by UTC date
    (`stored_on`) and compacted into large files clustered by time to enable data skipping.
    """
    # Salt with a row hash so a micro-batch, whose documents share a timestamp, can span many tasks.
    partitioned = documents.repartitionByRange(
        "created_at", xxhash64(*documents.columns)
    )
    with_date = partitioned.withColumn("stored_on", utc_date("created_at"))
    return save_table(
        with_date.sortWithinPartitions("stored_on", "created_at"), target, ["stored_on"]
    )


def merge_topic(
    messages: DataFrame, documents: DataFrame, folder: str, clock: Column | None = None
) -> DataFrame:
    """Insert topic records that are missing from the store, and return the merged store.

    The merged store is written under `folder` and initialized from `documents` on the first merge.
    When messages share an identity, the earliest is `inserted`. Messages without an identity cannot
    be merged safely, so they are quarantined unchanged in the `unidentified` log.
    """
    spark = messages.sparkSession
    target = AppendOnlyLog(f"{folder}/store", f"{DOCUMENT_SCHEMA}, inserted boolean")
    existing = select_stored_columns(documents).withColumn("inserted", lit(False))
    identities = with_parsed_record(
        messages, "value", USER_RECORD_SCHEMA, *IDENTITY_COLUMNS
    ).select("*", "record.*")
    unidentified = identities.filter(~has_identity()).select(messages.columns)
    quarantine = AppendOnlyLog(f"{folder}/unidentified", messages.schema)
    if quarantine.appends(spark):
        join_keys = ["partition_id", "msg_offset"]
        unidentified = unidentified.join(quarantine.read(spark), join_keys, "left_anti")
    run_concurrently(
        spark,
        lambda: target.append(existing, "start"),
        lambda: quarantine.append(unidentified),
    )
    records = with_created_at(decode_messages(messages), clock)
    new_records = find_missing_records(
        records, target.read(spark), "appended_at", "partition_id", "msg_offset"
    )
    target.append(select_stored_columns(new_records).withColumn("inserted", lit(True)))
    return target.read(spark)


def resume_consumer(
    messages: DataFrame, offsets: DataFrame, folder: str, clock: Column | None = None
) -> DataFrame:
    """Store a stopped consumer's pending messages as one new batch.

    The batch is written to `store` under `folder`, then its offsets are committed to `offsets`,
    which extends the recorded log. Offsets are derived from the stored rows, so a crash between the
    two writes neither loses nor duplicates messages. Returns the batch's documents.
    """
    spark = messages.sparkSession
    store = AppendOnlyLog(
        f"{folder}/store",
        f"partition_id bigint, msg_offset bigint, replayed boolean, {DOCUMENT_SCHEMA}",
    )
    offset_log = AppendOnlyLog(f"{folder}/offsets", OFFSET_SCHEMA)
    all_offsets = offsets.unionByName(offset_log.read(spark))
    batch_id = all_offsets.select(coalesce(F.max("batch_id") + 1, lit(0))).first()[0]
    key = str(offset_log.appends(spark))

    pending = with_created_at(
        decode_messages(get_pending_messages(messages, all_offsets)), clock
    )
    store.append(pending.drop("appended_at"), key)
    stored = store.read(spark, key)
    end_offsets = stored.groupBy(
        lit(batch_id).cast("bigint").alias("batch_id"), "partition_id"
    ).agg(
        (F.max("msg_offset") + 1).alias("next_offset"),
        F.min("created_at").alias("started_at"),
        current_timestamp().alias("committed_at"),
    )
    offset_log.append(end_offsets, key)
    return stored
