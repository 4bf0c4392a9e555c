"""File streams and Hadoop file system operations that Spark's writers do not provide."""

import logging
import re
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_logger = logging.getLogger(__name__)

# Spark's default maximum input split size.
_SPLIT_BYTES = 128 * 1024 * 1024


def stream_parquet(
    spark: SparkSession,
    glob: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
    **options: str | bool,
) -> DataFrame:
    """Stream the Parquet files matching `glob`, oldest first, passing `options` to the reader.

    Without `files_per_batch`, each micro-batch is limited to a few input splits per core, so that a
    crash while processing a large backlog loses little work.
    """
    rate_limit = (
        {"maxBytesPerTrigger": 4 * _SPLIT_BYTES * spark.sparkContext.defaultParallelism}
        if files_per_batch is None
        else {"maxFilesPerTrigger": files_per_batch}
    )
    # By default, Spark silently skips a new file that is a week older than one it has read.
    reader = spark.readStream.options(maxFileAge="36500d", **rate_limit, **options)
    return reader.schema(schema).parquet(glob)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` matches literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A folder on the session's file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def is_local(self) -> bool:
        """Return whether the folder is on a mounted file system, not HDFS or an object store."""
        return self._fs.getUri().getScheme() == "file"

    def exists(self) -> bool:
        """Return whether the folder exists."""
        return self._fs.exists(self._hadoop_path(self.path))

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._fs.mkdirs(self._hadoop_path(self.path))

    def has(self, name: str) -> bool:
        """Return whether the folder contains a file or subfolder called `name`."""
        return self._fs.exists(self._child(name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries matching a glob pattern."""
        statuses = self._fs.globStatus(
            self._hadoop_path(f"{escape_glob(self.path)}/{pattern}")
        )
        return sorted(status.getPath().getName() for status in statuses or ())

    def full_path(self) -> str:
        """Return the fully qualified path, with scheme and host, as Spark's readers report it."""
        return self._fs.makeQualified(self._hadoop_path(self.path)).toString()

    def subfolders(self) -> dict[str, int]:
        """Map the full path of each subfolder, including hidden ones, to its mtime in epoch ms."""
        statuses = self._fs.listStatus(self._hadoop_path(self.path))
        folders = (status for status in statuses if status.isDirectory())
        return {
            status.getPath().toString(): status.getModificationTime()
            for status in folders
        }

    def date_by_path(self, pattern: str) -> None:
        """Set increasing mtimes on matching files so that a stream reads them in path order."""
        statuses = self._fs.globStatus(
            self._hadoop_path(f"{escape_glob(self.path)}/{pattern}")
        )
        paths = sorted((status.getPath() for status in statuses or ()), key=str)
        for mtime_ms, path in enumerate(
            paths, time.time_ns() // 1_000_000 - len(paths)
        ):
            self._fs.setTimes(path, mtime_ms, -1)

    def require_empty(self, purpose: str) -> None:
        """Raise FileExistsError if the folder is not empty, since overwriting would delete data."""
        if self.names("*"):
            raise FileExistsError(
                f"{purpose} needs an empty folder, but {self.path} is in use"
            )

    def size(self) -> int:
        """Return the folder's recursive size in bytes, or 0 if it does not exist."""
        return self.size_of("") if self.exists() else 0

    def size_of(self, name: str) -> int:
        """Return the size in bytes of the file or subfolder `name`."""
        return self._fs.getContentSummary(self._child(name)).getLength()

    def add_file(self, name: str, content: bytes) -> None:
        """Write a small file, which must not already exist."""
        stream = self._fs.create(self._child(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_in(self, source: str, name: str) -> None:
        """Move `source` into this folder as `name`, which must not already exist."""
        if self.has(name) or not self._fs.rename(
            self._hadoop_path(source), self._child(name)
        ):
            raise OSError(f"could not rename {source} to {self.path}/{name}")

    def write_once(self, name: str, write: Callable[[str], None]) -> bool:
        """Create the subfolder `name` with `write` unless it exists. Return whether it was written.

        Data is written to a hidden staging folder and then renamed, so the commit is atomic and an
        interrupted write can safely be retried.
        """
        if self.has(name):
            _logger.info(
                "skipping %s/%s, which an earlier attempt wrote", self.path, name
            )
            return False
        staging_path = f"{self.path}/_staging-{uuid.uuid4().hex}"
        write(staging_path)
        self.move_in(staging_path, name)
        _logger.info("wrote %s/%s", self.path, name)
        return True

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
