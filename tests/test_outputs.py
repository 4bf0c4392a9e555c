"""Test append-only logs and versioned tables."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit

from ingestlens.sources.outputs import VersionedTable, AppendOnlyLog
from tests.compare import collect_sorted


def test_failed_append_commits_nothing_and_can_be_retried(spark, tmp_path):
    log = AppendOnlyLog(f"{tmp_path}/odd [name] *", "id bigint")
    df = spark.range(8, numPartitions=8)
    with pytest.raises(PySparkException):
        log.append(df.filter(assert_true(col("id") < 7).isNull()), "first")
    assert log.read(spark).isEmpty()
    assert [log.append(df, "first"), log.append(df, "first")] == [True, False]
    assert log.append(df)
    assert (log.read(spark).count(), log.read(spark, "first").count()) == (16, 8)


def test_upserts_apply_in_version_order_before_and_after_compaction(spark, tmp_path):
    table = VersionedTable(str(tmp_path), "key int, value int", ["key"], fold_after=3)
    assert table.read(spark).isEmpty()
    expected = {}
    for version, changes in enumerate([{1: 0, 2: 0}, {2: None}, {3: 2}, {1: 3}, {}]):
        assert table.upsert(
            spark.createDataFrame(changes.items(), table.schema), version
        )
        expected |= changes
        assert dict(collect_sorted(table.read(spark))) == expected
    assert not table.upsert(spark.createDataFrame([(9, 9)], table.schema), 3)
    assert dict(collect_sorted(table.read(spark, version=1))) == {1: 0, 2: None}
    assert not any("changes=1" in path for path in table.read(spark).inputFiles())


def test_small_updates_do_not_rewrite_a_large_table(spark, tmp_path):
    table = VersionedTable(
        f"{tmp_path}/a [b]", "id bigint, value bigint", ["id"], fold_after=1
    )
    for version, num_rows in enumerate([200_000, 3, 2]):
        table.upsert(
            spark.range(num_rows).withColumn("value", lit(version).cast("bigint")),
            version,
        )
    assert [path.name for path in (tmp_path / "a [b]").glob("version=*")] == [
        "version=0"
    ]
    assert collect_sorted(table.read(spark).groupBy("value").count()) == [
        (0, 199_997),
        (1, 1),
        (2, 2),
    ]
