"""Tests for session configuration, shared folders, concurrent actions and scan parallelism."""

import random
import threading
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ingestlens.session import (
    get_shared_folder,
    run_concurrently,
    size_shuffles,
    get_task_memory_bytes,
    new_work_folder,
)
from ingestlens.sources.tables import read_table
from tests.compare import get_physical_plan


def test_work_folders_are_unique_and_under_configured_shared_folder(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", "hdfs:///shared/")
    assert get_shared_folder(session) == "hdfs:///shared"
    assert new_work_folder(session, "job").startswith("hdfs:///shared/job-")
    assert new_work_folder(session, "job") != new_work_folder(session, "job")


@pytest.mark.parametrize(("chosen", "expected"), [(None, "409600"), ("7", "7")])
def test_shuffle_partitions_scale_with_input_unless_configured(spark, chosen, expected):
    session = spark.newSession()
    conf_key = "spark.sql.shuffle.partitions"
    session.conf.unset(conf_key)
    if chosen:
        session.conf.set(conf_key, chosen)
    size_shuffles(session, input_bytes=100 * 1024**4)
    assert session.conf.get(conf_key) == expected


@pytest.mark.parametrize(
    ("master", "settings", "megabytes"),
    [
        ("local[4]", {}, 256),
        ("yarn", {"spark.executor.memory": "16GB", "spark.executor.cores": "4"}, 4096),
        ("yarn", {"spark.executor.memory": "2048"}, 256),
    ],
)
def test_task_memory_is_heap_size_per_core(master, settings, megabytes):
    context = SimpleNamespace(master=master, defaultParallelism=4)
    assert (
        get_task_memory_bytes(SimpleNamespace(sparkContext=context, conf=settings))
        == megabytes * 2**20
    )


def test_shared_folder_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="all executors share"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_shared_folder_uses_spark_context_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: "hdfs:///shared/1"
    )
    assert (
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
        == "hdfs:///shared/1"
    )


def test_read_table_preserves_explicit_session_config(spark, empty_capture):
    session = spark.newSession()
    conf_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    session.conf.set(conf_key, "false")
    read_table(session, empty_capture, "user_messages")
    assert session.conf.get(conf_key) == "false"


def test_actions_run_concurrently_and_inherit_local_properties(spark):
    context = spark.sparkContext
    barrier = threading.Barrier(2, timeout=30)

    def wait_and_get_property():
        barrier.wait()
        return context.getLocalProperty("caller")

    context.setLocalProperty("caller", "test")
    assert run_concurrently(spark, wait_and_get_property, wait_and_get_property) == [
        "test",
        "test",
    ]


def test_action_error_is_raised_after_other_actions_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]


@pytest.mark.parametrize(("group_rows", "is_shuffled"), [(None, True), (10, False)])
def test_table_is_repartitioned_only_with_too_few_row_groups(
    spark, tmp_path, group_rows, is_shuffled
):
    rng = random.Random(1)
    num_rows = 50 * spark.sparkContext.defaultParallelism
    table = pa.table({"value": [rng.randbytes(100_000) for _ in range(num_rows)]})
    pq.write_table(table, tmp_path / "user_messages.parquet", row_group_size=group_rows)
    messages_df = read_table(spark, str(tmp_path), "user_messages", spread=True)
    assert ("Exchange" in get_physical_plan(messages_df)) == is_shuffled
