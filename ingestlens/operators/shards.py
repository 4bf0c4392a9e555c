"""Find a volume's committed shards, validate their lines and pack them into request envelopes.

`files` lists a volume (file_id, folder, file_name, modified_at, readable), and `lines` holds the
content of those files (file_id, line_no, line).
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_max,
    array_min,
    array_remove,
    array_size,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    inline,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    url_encode,
    when,
    zip_with,
)

from ingestlens import defaults
from ingestlens.functions.columns import floor_div, let, or_zero
from ingestlens.functions.strict_json import decode_text, is_blank, parse_value
from ingestlens.functions.times import wire_timestamp
from ingestlens.functions.wire import is_record, set_sent_at
from ingestlens.operators.ordered import (
    BLOCK_ROWS,
    RunningAggregate,
    position_block,
    row_number,
    with_running_aggregates,
)
from ingestlens.operators.reuse import (
    broadcast_if_small,
    materialize_and_observe,
    with_column_once,
)
from ingestlens.schemas import SHARD_PREFIX, SUCCESS_MARKER


def is_shard() -> Column:
    """Return whether a file name has the data shard prefix."""
    return col("file_name").startswith(SHARD_PREFIX)


def is_success_marker() -> Column:
    """Return whether a file is a success marker, which commits its folder but not subfolders."""
    return col("file_name") == SUCCESS_MARKER


def filter_committed_shards(files: DataFrame) -> DataFrame:
    """Return the shards whose folder has a success marker, including unreadable ones."""
    committed_folders = files.filter(is_success_marker()).select("folder")
    return files.filter(is_shard()).join(committed_folders, "folder", "left_semi")


def order_shards_for_dispatch(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return committed shards with their `line_count` and `ordinal` by name within the folder."""
    ordered = with_running_aggregates(
        filter_committed_shards(files),
        by=["folder"],
        order=["file_name", "file_id"],
        ordinal=row_number(),
    )
    return ordered.join(lines.groupBy("file_id").count(), "file_id", "left").select(
        "file_id",
        "folder",
        "file_name",
        "readable",
        "ordinal",
        or_zero("count").alias("line_count"),
    )


def summarize_uncommitted_folders(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return counts and last modified time for each folder with shards but no success marker."""
    committed_folders = files.filter(is_success_marker()).select("folder")
    return (
        files.filter(is_shard())
        .join(lines.groupBy("file_id").count(), "file_id", "left")
        .groupBy("folder")
        .agg(
            count("*").alias("shards"),
            or_zero(F.sum("count")).alias("line_count"),
            F.max("modified_at").alias("last_modified_at"),
        )
        .join(committed_folders, "folder", "left_anti")
    )


def get_readable_lines(shards: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the lines of the readable `shards`, each with its shard's `modified_at`.

    The file_id range is pushed down to the scan, so reading a few new shards avoids a full scan.
    """
    readable_shards = shards.filter("readable").select("file_id", "modified_at")
    shard_stats = struct(count("*"), F.min("file_id"), F.max("file_id"))
    readable_shards, (shard_count, min_id, max_id) = materialize_and_observe(
        readable_shards, shard_stats
    )
    lines_in_range = lines.filter(col("file_id").between(min_id, max_id))
    return lines_in_range.join(
        broadcast_if_small(readable_shards, shard_count), "file_id"
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add a rejection `reason`: blank, not_object or not_json; null for a JSON object."""
    return with_column_once(lines, "reason", _rejection_reason(col("line")))


def split_by_validity(validated_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of `validate_lines` into accepted and rejected lines."""
    is_accepted = col("reason").isNull()
    rejected = validated_lines.filter(~is_accepted).select(
        "file_id", "line_no", "line", "reason"
    )
    return validated_lines.filter(is_accepted).drop("reason"), rejected


def assign_envelope_slots(
    validated_lines: DataFrame,
    envelope_size: int = defaults.ENVELOPE_SIZE,
    positions: DataFrame | None = None,
) -> DataFrame:
    """Assign each line a 0-based envelope (`chunk_no`) and index (`pos`), per shard in line order.

    If there is a `reason` column, rejected lines do not occupy a slot. Small shards are numbered in
    a single task and large shards across many. Pass `positions` if it is a cheaper source of the
    file_id and line_no values used to identify large shards.
    """
    return reduce(
        DataFrame.unionByName,
        assign_slots_by_shard_size(validated_lines, envelope_size, positions),
    )


def assign_slots_by_shard_size(
    validated_lines: DataFrame, envelope_size: int, positions: DataFrame | None
) -> list[DataFrame]:
    """Assign slots, returning one DataFrame for small shards and another for large ones, if any."""
    _validate_envelope_size(envelope_size)
    overflow_lines = (validated_lines if positions is None else positions).filter(
        col("line_no") > BLOCK_ROWS
    )
    large_shard_ids, large_shard_count = materialize_and_observe(
        overflow_lines.select("file_id").distinct(), count("*")
    )
    large_shard_ids = broadcast_if_small(large_shard_ids, large_shard_count)
    accepted_flag = _reason_or_null(validated_lines).isNull().cast("bigint")

    shard_window = Window.partitionBy("file_id").orderBy("line_no")
    running_window = shard_window.rowsBetween(Window.unboundedPreceding, 0)
    small_shard_lines = (
        validated_lines.join(large_shard_ids, "file_id", "left_anti")
        if large_shard_count
        else validated_lines
    )
    branches = [
        small_shard_lines.withColumn(
            "record_no", F.sum(accepted_flag).over(running_window)
        )
    ]
    if large_shard_count:
        branches.append(
            with_running_aggregates(
                validated_lines.join(large_shard_ids, "file_id", "left_semi"),
                by=["file_id"],
                order=["line_no"],
                block=position_block("line_no"),
                sparse=True,
                record_no=RunningAggregate(F.sum, accepted_flag),
            )
        )
    index = col("record_no") - 1
    slot_cols = {
        "chunk_no": floor_div(index, envelope_size),
        "pos": (index % envelope_size).cast("int"),
    }
    return [branch.withColumns(slot_cols).drop("record_no") for branch in branches]


def pack_lines(lines: DataFrame, envelope_size: int, sent_at: Column) -> DataFrame:
    """Validate and pack `lines` in one pass, shuffling the lines of small shards only once.

    Returns one row per envelope, whose `body` is a JSON array of timestamped records, and one row
    per rejected line with its `reason`.
    """
    branches = assign_slots_by_shard_size(validate_lines(lines), envelope_size, lines)
    return reduce(
        DataFrame.union, (pack_envelopes(branch, sent_at) for branch in branches)
    )


def pack_envelopes(assigned_lines: DataFrame, sent_at: Column) -> DataFrame:
    """Like `pack_lines`, for lines that already have envelope slots assigned."""
    reason = _reason_or_null(assigned_lines)
    rejected_line_no = when(reason.isNotNull(), col("line_no")).alias("alone")
    sorted_lines = sort_array(collect_list(struct("line_no", "line")))
    return _build_envelopes(
        assigned_lines.withColumn("sent_at", sent_at)
        .groupBy("file_id", "chunk_no", rejected_line_no, reason.alias("reason"))
        .agg(F.min("sent_at").alias("sent_at"), sorted_lines.alias("lines"))
    )


def pack_whole_shards(
    shards: DataFrame, envelope_size: int, sent_at: Column
) -> DataFrame:
    """Like `pack_lines`, but without a shuffle, for rows that each hold all of a shard's `lines`."""
    _validate_envelope_size(envelope_size)

    def make_chunk(chunk_no: Column, reason: Column, lines: Column) -> Column:
        return struct(
            chunk_no.alias("chunk_no"), reason.alias("reason"), lines.alias("lines")
        )

    def split_into_chunks(records: Column) -> Column:
        starts = sequence(lit(0), array_size(records), lit(envelope_size))
        return transform(
            array_remove(starts, array_size(records)),
            lambda start, chunk_no: make_chunk(
                chunk_no, lit(None), F.slice(records, start + 1, envelope_size)
            ),
        )

    def build_shard_chunks(reasons: Column) -> Column:
        accepted = F.filter("lines", lambda _, i: reasons[i].isNull())
        rejected = zip_with(
            F.filter("lines", lambda _, i: reasons[i].isNotNull()),
            array_compact(reasons),
            lambda line, reason: make_chunk(lit(None), reason, array(line)),
        )
        return concat(let(accepted, split_into_chunks), rejected)

    exploded_chunks = inline(
        let(transform("lines.line", _rejection_reason), build_shard_chunks)
    )
    return _build_envelopes(
        shards.select("file_id", "modified_at", exploded_chunks).withColumn(
            "sent_at", sent_at
        )
    )


def with_request_id(envelopes: DataFrame) -> DataFrame:
    """Add a `request_id` that is safe in an HTTP header and unique within the outbox."""
    encoded_file_id = url_encode(col("file_id").cast("string"))
    return envelopes.withColumn(
        "request_id", concat_ws(":", encoded_file_id, "chunk_no")
    )


def _rejection_reason(line: Column) -> Column:
    return (
        when(is_record(line), None)
        .when(is_blank(line), "blank")
        .when(parse_value(decode_text(line)).isNotNull(), "not_object")
        .otherwise("not_json")
    )


def _reason_or_null(lines: DataFrame) -> Column:
    return col("reason") if "reason" in lines.columns else lit(None).cast("string")


def _build_envelopes(chunks: DataFrame) -> DataFrame:
    """Build an envelope from each row's ordered `lines`, setting its `sent_at` on every record.

    A row with a `reason` holds one rejected line instead.
    """
    line_numbers = col("lines.line_no")
    is_rejected = col("reason").isNotNull()
    records = transform("lines.line", lambda line: set_sent_at(line, "sent_at"))
    body = concat(lit("["), array_join(records, ","), lit("]"))
    return chunks.withColumn("sent_at", wire_timestamp("sent_at")).select(
        "file_id",
        col("chunk_no").cast("bigint"),
        array_size("lines").cast("bigint").alias("record_count"),
        array_min(line_numbers).alias("first_line_no"),
        array_max(line_numbers).alias("last_line_no"),
        "sent_at",
        when(~is_rejected, body).alias("body"),
        *(
            when(is_rejected, col("lines")[0][name]).alias(name)
            for name in ("line_no", "line")
        ),
        "reason",
    )


def _validate_envelope_size(size: int) -> None:
    if size < 1:
        raise ValueError(f"an envelope must hold at least one record, not {size}")
