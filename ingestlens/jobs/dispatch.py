"""Producer jobs: generate shards and batch committed shards into envelopes in an outbox."""

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, count, when

from ingestlens import defaults
from ingestlens.functions.columns import or_zero
from ingestlens.functions.times import wall_clock_timestamp
from ingestlens.operators.generator import generate_users
from ingestlens.operators.reuse import materialize_and_observe
from ingestlens.operators.shards import (
    filter_committed_shards,
    pack_lines,
    pack_whole_shards,
    get_readable_lines,
)
from ingestlens.session import run_concurrently
from ingestlens.sources import volume
from ingestlens.sources.outputs import AppendOnlyLog, append_to_logs


@dataclass(frozen=True)
class Outbox:
    """Dispatch output logs under `folder`. `id_type` is the data type of the shards' file_id."""

    folder: str
    id_type: str = "string"

    @property
    def envelopes(self) -> AppendOnlyLog:
        return self._log(
            "envelopes",
            "chunk_no bigint, record_count bigint, first_line_no bigint, last_line_no bigint, "
            "sent_at string, body string",
        )

    @property
    def rejected_lines(self) -> AppendOnlyLog:
        return self._log("rejected_lines", "line_no bigint, line string, reason string")

    @property
    def unreadable_shards(self) -> AppendOnlyLog:
        return self._log("unreadable_shards", "folder string, file_name string")

    def add(self, packed: DataFrame, key: str) -> None:
        """Append the envelopes and rejected lines from `pack_lines` to their respective logs."""
        logs = {"envelopes": self.envelopes, "rejected": self.rejected_lines}
        log_name = when(col("reason").isNull(), "envelopes").otherwise("rejected")
        append_to_logs(
            packed.withColumn("log", log_name), logs, f"{self.folder}/_packed", key
        )

    def report_unreadable(self, shards: DataFrame, key: str) -> None:
        self.unreadable_shards.append(
            shards.select("file_id", "folder", "file_name"), key
        )

    def summary(self, spark: SparkSession) -> DataFrame:
        """Count accepted lines, rejected lines and envelopes for each non-empty shard."""
        sent = self.envelopes.read(spark).select("file_id", "record_count")
        rejected = self.rejected_lines.read(spark).select("file_id", "line_no")
        return (
            sent.unionByName(rejected, allowMissingColumns=True)
            .groupBy("file_id")
            .agg(
                or_zero(F.sum("record_count")).alias("accepted_lines"),
                count("line_no").alias("rejected_lines"),
                count("record_count").alias("envelopes"),
            )
        )

    def _log(self, name: str, columns: str) -> AppendOnlyLog:
        return AppendOnlyLog(
            f"{self.folder}/{name}", f"file_id {self.id_type}, {columns}"
        )


def generate_shards(
    spark: SparkSession,
    folder: str,
    rows: int = defaults.ROWS,
    shards: int = defaults.SHARDS,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Write synthetic users as shards to `folder`, which must be empty, and read them back."""
    volume.write_shards(generate_users(spark, rows, shards, seed), folder)
    return volume.read_users(spark, folder)


def dispatch(
    shards: DataFrame,
    lines: DataFrame,
    outbox: Outbox,
    size: int = defaults.ENVELOPE_SIZE,
    clock: Column | None = None,
    key: str | None = None,
) -> None:
    """Timestamp records from committed `shards` and append them to the outbox in batches of `size`.

    Unreadable shards and lines that are not JSON objects are logged and skipped. `clock` supplies
    the send time and may reference a shard's modified_at; it defaults to the wall-clock time when
    each envelope is packed. Calls with the same `key` are idempotent.
    """
    clock = wall_clock_timestamp() if clock is None else clock
    key = key or uuid.uuid4().hex
    run_concurrently(
        shards.sparkSession,
        lambda: outbox.add(
            pack_lines(get_readable_lines(shards, lines), size, clock), key
        ),
        lambda: outbox.report_unreadable(shards.filter(~col("readable")), key),
    )


def dispatch_folder(
    spark: SparkSession,
    root: str,
    outbox: Outbox,
    size: int = defaults.ENVELOPE_SIZE,
    clock: Column | None = None,
) -> None:
    """Recursively dispatch JSON Lines shards under `root` from folders with a success marker."""
    folders = volume.list_committed_folders(spark, root)
    shards = filter_committed_shards(volume.list_files(spark, folders))
    dispatch_listed(spark, shards, outbox, size, clock)


def dispatch_listed(
    spark: SparkSession,
    shards: DataFrame,
    outbox: Outbox,
    size: int = defaults.ENVELOPE_SIZE,
    clock: Column | None = None,
    key: str | None = None,
) -> list[str]:
    """Dispatch the `shards` from a volume listing, reading each one once.

    Short shards are packed in the task that reads them to avoid a shuffle. Long shards are
    distributed across tasks. Returns the keys of the new outbox entries.
    """
    clock = wall_clock_timestamp() if clock is None else clock
    key, keys = key or uuid.uuid4().hex, []
    is_short = col("is_short")
    size_flags = array(bool_or(is_short), bool_or(~is_short))
    shards, (has_short, has_long) = materialize_and_observe(shards, size_flags)
    short_shards = shards.filter(is_short)
    long_shards = shards.filter(~is_short)
    if has_short:
        keys.append(f"{key}-short")
        outbox.add(
            pack_whole_shards(
                volume.read_short_shards(spark, short_shards), size, clock
            ),
            keys[-1],
        )
        logs = (outbox.envelopes, outbox.rejected_lines)
        sent, rejected = (log.read(spark, keys[-1]).select("file_id") for log in logs)
        outbox.report_unreadable(
            short_shards.join(sent.union(rejected), "file_id", "left_anti"), keys[-1]
        )
    if has_long:
        keys.append(f"{key}-long")
        dispatch(
            *volume.read_long_shards(spark, long_shards), outbox, size, clock, keys[-1]
        )
    return keys
