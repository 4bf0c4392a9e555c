"""Spark session setup and the shared folder where jobs store intermediate results."""

import functools
import re
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_PARTITION_BYTES = 256 * 1024 * 1024

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# Lower bound for clusters whose executors have not all registered yet.
_MIN_LISTING_TASKS = 8

_DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The default, INT96, has no statistics, which prevents data skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streams sharing a session would otherwise evict each other's codegen cache entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every Column dominates the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_REQUIRED_CONF = {
    # Keep the last value when a JSON object has duplicate keys.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Optimize skewed joins even when that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Omit `master` to use the value from spark-submit."""
    builder = SparkSession.builder.appName("ingestlens")
    builder = builder.config(map={**_DEFAULT_CONF, **(settings or {})})
    if master:
        builder = builder.master(master)
    return prepare(builder.getOrCreate())


def prepare(spark: SparkSession) -> SparkSession:
    """Configure an existing session for this library without overriding explicit settings.

    The two required settings must remain set, since Spark reads them lazily at execution time.
    """
    _set_missing_conf(spark, _REQUIRED_CONF)
    # Pickle task code by value so that executors do not need this package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
    return spark


def size_shuffles(spark: SparkSession, input_bytes: int = 0) -> None:
    """Set shuffle partitions to one per core or per 256 MB of input, unless already configured.

    Adaptive execution coalesces small partitions, but never adds partitions to an aggregation.
    """
    if spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None:
        num_partitions = max(get_min_partitions(spark), input_bytes // _PARTITION_BYTES)
        spark.conf.set(SHUFFLE_PARTITIONS_KEY, num_partitions)


def configure_listing_parallelism(spark: SparkSession) -> None:
    """Use one listing task per core instead of one per subfolder, unless already configured.

    The setting must remain set, since a file stream reads it on every trigger.
    """
    num_tasks = max(spark.sparkContext.defaultParallelism, _MIN_LISTING_TASKS)
    _set_missing_conf(spark, {_LISTING_PARALLELISM_KEY: str(num_tasks)})


def get_min_partitions(spark: SparkSession) -> int:
    """Return the minimum partition count: one per core.

    A cluster may still be scaling up, so it gets at least `spark.sql.shuffle.partitions`.
    """
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if _is_local(spark)
        else max(cores, int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)))
    )


def get_task_memory_bytes(spark: SparkSession) -> int:
    """Return the heap bytes per concurrent task, assuming 8 cores per executor if unset."""
    if _is_local(spark):
        conf_key = "spark.driver.memory"
        slots = spark.sparkContext.defaultParallelism
    else:
        conf_key = "spark.executor.memory"
        slots = int(spark.conf.get("spark.executor.cores", "8"))
    amount, unit = re.match(
        r"\s*(\d+)([bkmgt]?)", spark.conf.get(conf_key, "1g").lower()
    ).groups()
    return int(amount) * 1024 ** "bkmgt".index(unit or "m") // slots


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session."""
    applied_keys = _set_missing_conf(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to make use of idle cores.

    Returns their results in order. If one fails, the others finish before its error is raised.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, from `spark.checkpoint.dir` or `setCheckpointDir`.

    Only a single-machine session may name none; it gets a temporary folder.
    """
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not _is_local(spark):
        raise ValueError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return _create_temp_folder()


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def _set_missing_conf(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


@functools.cache
def _create_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="ingestlens-")
