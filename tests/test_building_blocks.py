"""Test that the skew-resistant operators match their naive single-task equivalents."""

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, every, floor, spark_partition_id

from ingestlens.operators.ordered import (
    RunningAggregate,
    asof_join_forward,
    with_global_row_number,
    position_block,
    row_number,
    with_running_aggregates,
)
from ingestlens.operators.percentiles import exact_percentiles
from ingestlens.operators.reuse import join_lookup
from tests.compare import sort_rows, collect_sorted


@pytest.fixture(scope="module")
def series(spark):
    rng = random.Random(3)
    rows = [
        (
            rng.choice(["hot", "hot", None, f"k{n % 9}"]),
            n * 977,
            rng.choice([None, n % 17 - 8]),
        )
        for n in range(-400, 400)
    ]
    rng.shuffle(rows)
    return spark.createDataFrame(rows, "key string, position bigint, value bigint")


@pytest.mark.parametrize("by", [[], ["key"]])
@pytest.mark.parametrize("sampled", [False, True])
@pytest.mark.parametrize("reverse", [False, True])
def test_running_aggregates_match_window_functions(series, by, sampled, reverse):
    result = with_running_aggregates(
        series,
        by=by,
        order=["position"],
        block=None if sampled else position_block("position"),
        reverse=reverse,
        place=row_number(),
        total=RunningAggregate(F.sum, "value"),
        earlier_peak=RunningAggregate(F.max, "value", inclusive=False),
    )
    window = Window.partitionBy(*by).orderBy(
        desc("position") if reverse else "position"
    )
    expected = series.select(
        "*",
        F.row_number().over(window),
        F.sum("value").over(window),
        F.max("value").over(window.rowsBetween(Window.unboundedPreceding, -1)),
    )
    assert collect_sorted(result) == collect_sorted(expected)


@pytest.mark.parametrize("by", [[], ["key"]])
@pytest.mark.parametrize("reverse", [False, True])
def test_two_level_blocks_do_not_change_results(series, by, reverse):
    position = col("position")
    sparse_df = series.withColumn("position", floor(position * F.abs(position) / 100))

    def compute_aggregates(sparse):
        return with_running_aggregates(
            sparse_df,
            by=by,
            order=["position"],
            block=position_block("position"),
            sparse=sparse,
            reverse=reverse,
            place=row_number(),
            earlier_total=RunningAggregate(F.sum, "value", inclusive=False),
        )

    assert collect_sorted(compute_aggregates(sparse=True)) == collect_sorted(
        compute_aggregates(sparse=False)
    )


@pytest.mark.parametrize("sampled", [False, True])
def test_long_sequence_is_distributed_across_partitions(spark, sampled):
    num_rows = 2_000_000
    block = None if sampled else position_block("id")
    numbered = with_running_aggregates(
        spark.range(num_rows), order=["id"], block=block, place=row_number()
    )
    partition_stats = numbered.groupBy(spark_partition_id()).agg(
        count("*").alias("rows"), every(col("place") == col("id") + 1).alias("right")
    )
    assert all(
        stats.right and stats.rows < num_rows / 2 for stats in partition_stats.collect()
    )


def test_global_row_numbers_are_consecutive(series):
    numbered = collect_sorted(
        with_global_row_number(series, "place", ["position"]).select(
            "position", "place"
        )
    )
    assert [row_num for _, row_num in numbered] == list(range(1, 801))


@pytest.mark.parametrize("strictly", [False, True])
def test_forward_asof_join_picks_nearest_match_then_smallest_value(spark, strictly):
    rng = random.Random(5)
    left_rows = [(rng.randrange(3), rng.randrange(40) * 9000, n) for n in range(200)]
    right_rows = [(rng.randrange(1, 4), rng.randrange(35) * 9000, n) for n in range(40)]
    joined = asof_join_forward(
        spark.createDataFrame(left_rows, "key int, position bigint, row int"),
        spark.createDataFrame(right_rows, "key int, position bigint, mark int"),
        by=["key"],
        on="position",
        strictly=strictly,
        block=position_block("position"),
    )

    def find_next_match(key, position):
        min_pos = position + 1 if strictly else position
        candidates = [
            (pos, value)
            for right_key, pos, value in right_rows
            if right_key == key and pos >= min_pos
        ]
        return min(candidates, default=(None, None))[1]

    expected = [
        (row_id, find_next_match(key, position)) for key, position, row_id in left_rows
    ]
    assert collect_sorted(joined.select("row", "next.mark")) == expected


def test_lookup_is_broadcast_only_within_row_limit(spark):
    df = spark.range(100).withColumn("key", col("id") % 7)
    lookup = spark.range(5).select(
        col("id").alias("key"), (col("id") * 2).alias("double")
    )
    within_limit, over_limit = (
        join_lookup(df, lookup, ["key"], "left", limit) for limit in (5, 4)
    )
    assert (
        collect_sorted(within_limit)
        == collect_sorted(over_limit)
        == collect_sorted(df.join(lookup, "key", "left"))
    )
    has_hint = [
        "broadcast" in str(join._jdf.queryExecution().analyzed())
        for join in (within_limit, over_limit)
    ]
    assert has_hint == [True, False]


@pytest.mark.parametrize("data_type", ["bigint", "double"])
def test_exact_percentiles_use_nearest_rank(spark, data_type):
    rng = random.Random(9)
    groups = {
        "one": [5],
        "equal": [7] * 50,
        "close": [10**12 + rng.randrange(500) for _ in range(300)],
        "wide": [int(rng.gauss(0, 1) * 10 ** rng.randrange(15)) for _ in range(401)],
        "ends": [-(2**63), 0, 0, 2**63 - 1],
    }
    convert = int if data_type == "bigint" else float
    rows = [
        (name, convert(value)) for name, values in groups.items() for value in values
    ]
    rows += [("one", None), ("none", None)]
    df = spark.createDataFrame(rows, f"g string, v {data_type}")
    percents = {f"p{percent}": percent for percent in (1, 50, 95, 100)}

    def percentile(values, percent):
        return convert(sorted(values)[math.ceil(percent * len(values) / 100) - 1])

    expected = [
        (name, *(percentile(values, percent) for percent in percents.values()))
        for name, values in groups.items()
    ]
    assert collect_sorted(exact_percentiles(df, ["g"], "v", percents)) == sort_rows(
        expected
    )
