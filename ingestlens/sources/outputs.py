"""Parquet output tables. All writes are safe to retry and never delete data."""

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, max_by, struct, xxhash64
from pyspark.sql.types import StructType

from ingestlens.schemas import SUCCESS_MARKER
from ingestlens.session import configure_listing_parallelism
from ingestlens.sources.files import Folder, escape_glob, stream_parquet

Schema = StructType | str

_FULL_VERSION_PREFIX = "version="
_CHANGES_PREFIX = "changes="

# Attempting dictionary encoding on these mostly unique columns nearly doubles write time.
_HIGH_CARDINALITY_COLUMNS = ("name", "email", "password", "line", "body", "value")

MARK_SUCCESS_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

_PARQUET_OPTIONS = {
    **{
        f"parquet.enable.dictionary#{name}": "false"
        for name in _HIGH_CARDINALITY_COLUMNS
    },
    # Writes are committed by renaming the staging folder, so no success marker is needed.
    MARK_SUCCESS_KEY: "false",
}


def parquet_writer(df: DataFrame, rows_per_file: int = 0) -> DataFrameWriter:
    """Return a writer with the library's Parquet options. `rows_per_file=0` means no limit."""
    # A reader buffers up to 4,096 rows of a row group, which for envelopes is the whole group.
    row_group_mb = 4 if "body" in df.columns else 32
    writer = df.write.format("parquet").option(
        "parquet.block.size", row_group_mb * 2**20
    )
    return writer.options(maxRecordsPerFile=rows_per_file, **_PARQUET_OPTIONS)


@dataclass(frozen=True)
class AppendOnlyLog:
    """An append-only table, with a subfolder per append."""

    path: str
    schema: Schema
    rows_per_file: int = 0

    def append(self, df: DataFrame, key: str | None = None) -> bool:
        """Append `df` unless `key` is already committed. Return whether it was written."""
        return self._add(
            df.sparkSession, key, parquet_writer(df, self.rows_per_file).save
        )

    def append_row(
        self, spark: SparkSession, row: dict, key: str | None = None
    ) -> bool:
        """Like `append`, but write a single row from the driver to avoid running a Spark job."""
        buffer = pa.BufferOutputStream()
        pq.write_table(pa.Table.from_pylist([row]), buffer)

        def write(staging_path: str) -> None:
            name = f"part-00000-{uuid.uuid4()}.parquet"
            Folder(spark, staging_path).add_file(name, buffer.getvalue().to_pybytes())

        return self._add(spark, key, write)

    def has(self, spark: SparkSession, key: str) -> bool:
        """Return whether an append has been committed under `key`."""
        return Folder(spark, self.path).has(f"entry={key}")

    def appends(self, spark: SparkSession) -> int:
        """Return the number of committed appends."""
        return len(Folder(spark, self.path).names("entry=*"))

    def read(self, spark: SparkSession, key: str | None = None) -> DataFrame:
        """Read all rows, or only those appended under `key`."""
        Folder(spark, self.path).create()
        configure_listing_parallelism(spark)
        path = self.path if key is None else f"{self.path}/entry={key}"
        return spark.read.schema(self.schema).parquet(
            escape_glob(path), recursiveFileLookup=True
        )

    def stream(
        self, spark: SparkSession, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read all rows as a stream, starting with the oldest file."""
        Folder(spark, self.path).create()
        configure_listing_parallelism(spark)
        glob = escape_glob(self.path)
        return stream_parquet(
            spark, glob, self.schema, files_per_batch, recursiveFileLookup=True
        )

    def _add(
        self, spark: SparkSession, key: str | None, write: Callable[[str], None]
    ) -> bool:
        return Folder(spark, self.path).write_once(
            f"entry={key or uuid.uuid4().hex}", write
        )


def append_to_logs(
    df: DataFrame, logs: Mapping[str, AppendOnlyLog], staging_path: str, key: str
) -> None:
    """Append each row to the log named in its `log` column, evaluating `df` only once.

    Retrying with the same `key` completes an interrupted call.
    """
    spark, entry = df.sparkSession, f"entry={key}"
    pending_logs = {name: log for name, log in logs.items() if not log.has(spark, key)}
    if pending_logs:
        Folder(spark, staging_path).write_once(
            entry, parquet_writer(df).partitionBy("log").save
        )
    for name, log in pending_logs.items():
        partition = Folder(spark, f"{staging_path}/{entry}/log={name}")
        target = Folder(spark, log.path)
        partition.create()
        target.create()
        target.move_in(partition.path, entry)


@dataclass(frozen=True)
class VersionedTable:
    """A streaming output table that supports full replacement and, given a non-null `key`, upserts.

    Each write adds a versioned subfolder, and rewriting a version is a no-op. An upsert writes only
    a delta, which is merged with the latest snapshot on read. Every `fold_after` versions, the
    deltas are compacted into a new snapshot if they have reached `fold_share` of the current one's
    size, so that small upserts never cause a large table to be rewritten.
    """

    path: str
    schema: Schema
    key: Sequence[str] = ()
    fold_after: int = 32
    fold_share: float = 0.25

    @property
    def checkpoint(self) -> str:
        """The stream's checkpoint location, inside the table folder so the two stay in sync."""
        return f"{self.path}/_checkpoint"

    def replace(self, df: DataFrame, version: int) -> bool:
        """Write `df` as a full snapshot. Return whether the version was new."""
        folder = Folder(df.sparkSession, self.path)
        return folder.write_once(
            f"{_FULL_VERSION_PREFIX}{version}", parquet_writer(df).save
        )

    def upsert(self, df: DataFrame, version: int) -> bool:
        """Upsert `df`, which must have one row per key. Return whether the version was new."""
        folder = Folder(df.sparkSession, self.path)
        is_new = folder.write_once(
            f"{_CHANGES_PREFIX}{version}", parquet_writer(df).save
        )
        if (version + 1) % self.fold_after == 0:
            snapshot_bytes, delta_bytes = (
                sum(map(folder.size_of, names))
                for names in _list_version_folders(folder, version)
            )
            if delta_bytes >= self.fold_share * snapshot_bytes:
                self.replace(self.read(df.sparkSession, version), version)
        return is_new

    def read(self, spark: SparkSession, version: int | None = None) -> DataFrame:
        """Read the table as of `version` (default: latest). It is empty before the first write."""
        version = self._newest(spark) if version is None else version
        snapshot_dirs, delta_dirs = _list_version_folders(
            Folder(spark, self.path), version
        )
        if len(snapshot_dirs + delta_dirs) <= 1:
            return self._scan(spark, snapshot_dirs + delta_dirs)
        snapshot = self._scan(spark, snapshot_dirs)
        # Setting basePath exposes each delta's version as the partition column `changes`.
        delta_reader = spark.read.schema(self.schema).option("basePath", self.path)
        latest = (
            delta_reader.parquet(*self._paths(delta_dirs))
            .groupBy(*self.key)
            .agg(max_by(struct(*snapshot.columns), "changes").alias("latest"))
        )
        unchanged = snapshot.join(latest, list(self.key), "left_anti")
        return latest.select("latest.*").unionByName(unchanged)

    def _newest(self, spark: SparkSession) -> int:
        """Return the latest version, or -1 if there is none.

        Checks the stream's commit log first: Spark retains only recent commits, so it lists fast.
        """
        names = Folder(spark, f"{self.checkpoint}/commits").names("[0-9]*")
        names = names or Folder(spark, self.path).names("*=[0-9]*")
        return max((int(name.rpartition("=")[2]) for name in names), default=-1)

    def _scan(self, spark: SparkSession, names: Sequence[str]) -> DataFrame:
        if not names:
            return spark.createDataFrame([], self.schema).limit(0)
        return spark.read.schema(self.schema).parquet(*self._paths(names))

    def _paths(self, names: Sequence[str]) -> list[str]:
        return [escape_glob(f"{self.path}/{name}") for name in names]


def save_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `df` as a plain Parquet table with a success marker, and read it back.

    The write is skipped if a committed table has the same rows, so reruns are idempotent. Any other
    data at `path`, including the input of `df`, raises FileExistsError.
    """
    folder = Folder(df.sparkSession, path)
    reader = df.sparkSession.read.schema(df.schema)
    is_committed = folder.has(SUCCESS_MARKER)
    if not (
        is_committed and _checksum(reader.parquet(escape_glob(path))) == _checksum(df)
    ):
        folder.require_empty("a table with other rows")
        writer = (
            parquet_writer(df)
            .option(MARK_SUCCESS_KEY, "true")
            .partitionBy(*partition_by)
        )
        writer.save(path, mode="append")
    return reader.parquet(escape_glob(path))


def _checksum(df: DataFrame) -> tuple:
    columns = sorted(df.columns)
    row_hash = xxhash64(*columns, *map(isnull, columns)).cast("decimal(20)")
    return tuple(df.agg(count("*"), F.sum(row_hash)).first())


def _list_version_folders(folder: Folder, version: int) -> tuple[list[str], list[str]]:
    """Return the folder names of the latest snapshot, if any, and later deltas, up to `version`."""
    delta_dirs = []
    for candidate in range(version, -1, -1):
        if folder.has(f"{_FULL_VERSION_PREFIX}{candidate}"):
            return [f"{_FULL_VERSION_PREFIX}{candidate}"], delta_dirs
        if folder.has(f"{_CHANGES_PREFIX}{candidate}"):
            delta_dirs.append(f"{_CHANGES_PREFIX}{candidate}")
    return [], delta_dirs
