"""I/O for a shared volume of JSON-lines shards, read into the same layout as its captured tables.

Here a file's `file_id` is its path. A shard `is_short` if it fits in one task's memory, which
determines the read strategy but not the result. In both cases, a shard is readable if its size
still matches the listing and Spark reads it to the end without an error.
"""

import logging
import re
import time
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    decode,
    element_at,
    encode,
    is_valid_utf8,
    lit,
    regexp_replace,
    replace,
    split,
    struct,
    substring_index,
    transform,
    url_decode,
    when,
)

from ingestlens.functions.columns import let
from ingestlens.operators.ordered import with_local_row_number
from ingestlens.operators.reuse import join_lookup, materialize
from ingestlens.schemas import GENERATED_USER_SCHEMA, SHARD_PREFIX, SUCCESS_MARKER
from ingestlens.session import get_task_memory_bytes
from ingestlens.sources.files import Folder, escape_glob
from ingestlens.sources.outputs import MARK_SUCCESS_KEY

_logger = logging.getLogger(__name__)

FILE_LISTING_SCHEMA = (
    "file_id string, folder string, file_name string, modified_at timestamp, bytes bigint, "
    "is_short boolean"
)

_LISTING_JOIN_KEYS = ["file_id", "bytes"]
_SHARD_READ_OPTIONS = {
    "pathGlobFilter": f"{SHARD_PREFIX}*",
    "recursiveFileLookup": "true",
}

# Spark decompresses files with these extensions, which may expand by the ratio below.
_COMPRESSED_FILE_PATTERN = r"\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)$"
_COMPRESSION_RATIO = 16

# Extracts the path of the unreadable file from Spark's error message.
_FAILED_FILE_PATTERN = re.compile(
    r"\[FAILED_READ_FILE\S*\] Encountered error while reading file (\S+)\.\s"
)
# One unreadable file fails its whole job, so keep jobs small to limit the work lost.
_FILES_PER_CORE = 8

# With coarse timestamps and clock skew, a folder modified this recently may change again without
# its mtime changing.
_SETTLING_MILLIS = 60_000
_LISTING_THREADS = 16


def write_shards(users: DataFrame, path: str) -> None:
    """Write a JSON-lines shard per partition into an empty folder, and then the success marker."""
    Folder(users.sparkSession, path).require_empty("a set of shards")
    users.write.option(MARK_SUCCESS_KEY, "true").json(path, mode="append")


def read_users(spark: SparkSession, path: str) -> DataFrame:
    """Read the generated users in `path` with their declared schema."""
    return spark.read.schema(GENERATED_USER_SCHEMA).json(escape_glob(path))


def list_committed_folders(spark: SparkSession, root: str) -> list[str]:
    """Recursively list folders with a success marker, including `root` and hidden folders."""
    return list_changed_folders(spark, root, {})[0]


def list_changed_folders(
    spark: SparkSession, root: str, settled: Mapping[str, int]
) -> tuple[list[str], dict[str, int]]:
    """List the committed folders that may have changed since the call that returned `settled`.

    Also returns `settled` for the next call: the mtimes of stable leaf folders. A leaf folder with
    an unchanged mtime has no new files and is skipped. Spark's own listing cannot be used here,
    since it hides success markers and any folder whose name starts with an underscore.
    """

    def inspect_folder(path: str) -> tuple[bool, dict[str, int]]:
        folder = Folder(spark, path)
        return folder.has(SUCCESS_MARKER), folder.subfolders()

    root_folder = Folder(spark, root)
    cutoff_ms = time.time() * 1000 - _SETTLING_MILLIS
    level = {root_folder.full_path(): 0} if root_folder.exists() else {}
    committed, leaf_mtimes = [], {}
    with ThreadPoolExecutor(_LISTING_THREADS) as pool:
        while level:
            leaf_mtimes |= dict(level.items() & settled.items())
            changed, next_level = [
                path for path in level if path not in leaf_mtimes
            ], {}
            for path, (has_marker, subfolders) in zip(
                changed, pool.map(inspect_folder, changed)
            ):
                next_level |= subfolders
                if has_marker:
                    committed.append(path)
                if not subfolders and 0 < level[path] < cutoff_ms:
                    leaf_mtimes[path] = level[path]
            level = next_level
    return sorted(committed), leaf_mtimes


def list_files(
    spark: SparkSession, folders: Sequence[str], limit: int | None = None
) -> DataFrame:
    """List the markers and non-empty shards in committed `folders`, as `FILE_LISTING_SCHEMA` rows.

    The folders are listed after their markers were seen, so none of their shards can be missed.
    Shards with up to `limit` bytes of text (default: `short_limit`) are flagged `is_short`.
    """
    markers = spark.createDataFrame(
        pa.table({"folder": pa.array(folders, pa.string())})
    ).select(
        concat("folder", lit(f"/{SUCCESS_MARKER}")).alias("file_id"),
        "folder",
        lit(SUCCESS_MARKER).alias("file_name"),
    )
    is_short = _estimate_text_bytes() <= (
        short_limit(spark) if limit is None else limit
    )
    shards = _list_shards(spark, folders).withColumn("is_short", is_short)
    shards = shards.filter(col("folder").isin(list(folders)))
    return shards.unionByName(markers, allowMissingColumns=True)


def short_limit(spark: SparkSession) -> int:
    """Return the maximum bytes of text to read as one row, allowing for a dozen copies in memory."""
    return min(get_task_memory_bytes(spark) // 64, 32 * 1024 * 1024)


def read_short_shards(spark: SparkSession, shards: DataFrame) -> DataFrame:
    """Read each shard in the non-empty listing `shards` as one row, skipping unreadable files.

    Returns file_id, modified_at and `lines`, an array of (line_no, line).
    """

    def add_line_number(line: Column, index: Column) -> Column:
        return struct((index + 1).cast("bigint").alias("line_no"), line.alias("line"))

    folders, max_sizes = zip(
        *shards.groupBy("folder").agg(F.max(_estimate_text_bytes())).collect()
    )
    # Each file is a single row, so a read error at any point drops the whole file.
    contents = _scan(spark, folders, wholetext=True).filter(
        _estimate_text_bytes() <= max(max_sizes)
    )
    matched = join_lookup(
        contents, shards.select("file_id", "bytes", "modified_at"), _LISTING_JOIN_KEYS
    )
    lines = transform(_split_lines(col("value")), add_line_number)
    return matched.select("file_id", "modified_at", lines.alias("lines"))


def read_long_shards(
    spark: SparkSession, shards: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Read each shard in the non-empty listing `shards`, split across tasks as needed.

    Returns the shards with a `readable` column, and their lines (file_id, line_no, line).
    """
    paths = sorted(shards.select("file_id").toArrow()[0].to_pylist())
    batch_size = _FILES_PER_CORE * spark.sparkContext.defaultParallelism
    batches = (
        _read_lines(spark, paths[i : i + batch_size])
        for i in range(0, len(paths), batch_size)
    )
    lines = reduce(DataFrame.union, batches)
    readable_files = lines.select(
        *_LISTING_JOIN_KEYS, lit(True).alias("readable")
    ).distinct()
    flagged = shards.join(readable_files, _LISTING_JOIN_KEYS, "left").fillna(
        False, "readable"
    )
    return materialize(flagged), lines.select("file_id", "line_no", "line")


def _read_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Return the numbered lines of the files that can be read in full.

    Spark can skip the rest of a corrupt file, but does not report which one. Instead, let the error
    propagate after Spark's own retries, then rerun the job without the file named in the error.
    """
    folders = sorted({path.rpartition("/")[0] for path in paths})
    while True:
        scanned = _scan(spark, folders, wholetext=False).filter(
            col("file_id").isin(paths)
        )
        lines = scanned.select(*_LISTING_JOIN_KEYS, "split", col("value").alias("line"))
        try:
            return with_local_row_number(lines, "line_no", ["file_id"], "split")
        except Exception as exc:
            match = _FAILED_FILE_PATTERN.search(str(exc))
            failed_path = match and Folder(spark, unquote(match[1])).full_path()
            if failed_path not in paths:
                raise
            _logger.warning("skipping %s, which cannot be read", failed_path)
            paths.remove(failed_path)


def _list_shards(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Recursively list the shards in `folders` on the cluster, without opening them."""
    path = _file_path()
    return spark.read.load(
        [*map(escape_glob, folders)], "binaryFile", **_SHARD_READ_OPTIONS
    ).select(
        path.alias("file_id"),
        regexp_replace(path, "/[^/]*$", "").alias("folder"),
        substring_index(path, "/", -1).alias("file_name"),
        col("modificationTime").alias("modified_at"),
        col("length").alias("bytes"),
    )


def _scan(spark: SparkSession, folders: Sequence[str], wholetext: bool) -> DataFrame:
    """Recursively read the shards in `folders` as text. Files pruned by a filter are not opened."""
    reader = spark.read.options(
        ignoreCorruptFiles=wholetext, ignoreMissingFiles=wholetext
    )
    return reader.text(
        [*map(escape_glob, folders)], wholetext, **_SHARD_READ_OPTIONS
    ).select(
        _file_path().alias("file_id"),
        "_metadata.file_name",
        col("_metadata.file_size").alias("bytes"),
        col("_metadata.file_block_start").alias("split"),
        "value",
    )


def _estimate_text_bytes() -> Column:
    """Estimate a file's maximum uncompressed size from its extension and size on disk."""
    return col("bytes") * when(
        col("file_name").rlike(_COMPRESSED_FILE_PATTERN), _COMPRESSION_RATIO
    ).otherwise(1)


def _split_lines(text: Column) -> Column:
    """Split a file's text into lines exactly as Spark's text reader would."""
    is_plain = is_valid_utf8(text) & ~text.contains("\r") & ~text.startswith("\ufeff")
    # Latin-1 maps every byte to a character, so invalid UTF-8 round-trips unchanged.
    latin1 = regexp_replace(
        decode(text.cast("binary"), "ISO-8859-1"), r"\A\xEF\xBB\xBF", ""
    )
    fallback_lines = transform(
        split(latin1, r"\r\n?|\n"),
        lambda line: encode(line, "ISO-8859-1").cast("string"),
    )

    def drop_trailing_empty(lines: Column) -> Column:
        ends_with_newline = (element_at(lines, -1) == "").cast("int")
        return F.slice(lines, 1, array_size(lines) - ends_with_newline)

    return let(
        when(is_plain, split(text, "\n")).otherwise(fallback_lines), drop_trailing_empty
    )


def _file_path() -> Column:
    """Return the input file's path with Spark's URL encoding removed."""
    path = col("_metadata.file_path")
    decoded = url_decode(replace(path, lit("+"), lit("%2B")))
    return when(path.contains("%"), decoded).otherwise(path)
