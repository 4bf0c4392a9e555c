import collections
import math
import struct

import pytest
import xxhash
from pyspark.sql.functions import col, when

from ingestlens.llm.sharding import (
    assign_shards,
    assign_slots,
    plan_resharding,
    write_shards,
)
from tests.llm.corpus import make_documents, same_rows, with_edge_case_rows


@pytest.fixture
def keys(spark):
    return spark.range(48_000).toDF("doc_id")


def expected_shard(key, weights):
    seed = 42 if key is None else xxhash.xxh64_intdigest(str(key), 42)

    def compute_rendezvous_score(shard):
        hash_bits = xxhash.xxh64_intdigest(struct.pack("<i", shard), seed) >> 12
        return -math.log((hash_bits + 0.5) / 2**52) / weights[shard]

    return min(weights, key=compute_rendezvous_score)


def test_matches_reference(spark):
    rows = with_edge_case_rows(["x"] * 200 + ["y" * 1_000_000])
    weights = {0: 1, 3: 2.5, 10: 0.5}
    actual = (
        assign_shards(make_documents(spark, rows), weights)
        .select("doc_id", "shard")
        .collect()
    )
    assert same_rows(
        actual, [(doc_id, expected_shard(doc_id, weights)) for doc_id, _ in rows]
    )


def test_shard_sizes_are_proportional_to_weights(keys):
    counts = dict(
        assign_shards(keys, {0: 1, 1: 2, 2: 5}).groupBy("shard").count().collect()
    )
    assert counts == pytest.approx({0: 6000, 1: 12_000, 2: 30_000}, rel=0.04)


def test_adding_shard_moves_only_proportional_share_of_keys(keys):
    moves = dict(plan_resharding(keys, 23, 24).groupBy("new_shard").count().collect())
    assert moves == pytest.approx({23: 2000}, rel=0.08)


def test_removing_shard_reassigns_only_its_keys(keys):
    moves = (
        plan_resharding(keys, 4, {0: 1, 2: 1, 3: 1})
        .select("old_shard", "new_shard")
        .distinct()
    )
    assert same_rows(moves.collect(), [(1, 0), (1, 2), (1, 3)])


def test_slots_are_contiguous_with_hot_and_null_keys(spark, joins):
    row_id = col("id")
    key = when(row_id % 3 == 0, 7).when(row_id % 11 != 0, row_id)
    df = spark.range(3000, numPartitions=5).select(key.alias("doc_id"))
    rows_by_shard = collections.defaultdict(list)
    for row in assign_slots(assign_shards(df, 3)).orderBy("slot").collect():
        rows_by_shard[row.shard].append(row)
    assert sum(map(len, rows_by_shard.values())) == 3000
    for shard_rows in rows_by_shard.values():
        assert [row.slot for row in shard_rows] == list(range(len(shard_rows)))
        sort_keys = [-1 if row.doc_id is None else row.doc_id for row in shard_rows]
        assert sort_keys == sorted(sort_keys)


def test_write_shards_preserves_all_rows(spark, tmp_path):
    docs = make_documents(spark, with_edge_case_rows(["x", "y"] * 20))
    write_shards(docs, str(tmp_path / "shards"), 4)
    actual = spark.read.parquet(str(tmp_path / "shards"))
    assert same_rows(actual.collect(), assign_shards(docs, 4).collect())


@pytest.mark.parametrize("shards", [0, {}, {0: 0}, {0: 1, 1: -1}, {0: math.nan}])
def test_rejects_invalid_shard_count_or_weights(keys, shards):
    with pytest.raises(ValueError):
        assign_shards(keys, shards)
