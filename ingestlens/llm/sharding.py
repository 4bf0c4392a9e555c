"""Sharding by weighted rendezvous hashing, implemented with built-in functions.

Each shard is scored by hashing the record key with the shard id, and the record goes to the shard
with the lowest score. A score does not depend on the other shards, so adding a shard or increasing
its weight only moves records to that shard, and removing a shard only moves its own records.
"""

import json
import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    col,
    from_json,
    lit,
    ln,
    monotonically_increasing_id,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)

from ingestlens.llm.frames import with_struct_fields
from ingestlens.operators.ordered import with_local_row_number
from ingestlens.operators.reuse import materialize

# Either a count of equally weighted shards with ids from 0, or a mapping of shard id to weight.
ShardSpec = int | Mapping[int, float]


def shard_of(key: Column, shards: ShardSpec) -> Column:
    """Return the shard id for `key`, chosen with probability proportional to the shard's weight.

    Keys are hashed as strings, so changing the integer type does not affect assignments. Null is
    treated like any other key. Ties go to the smaller shard id.
    """
    weights = dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else shards
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError("there must be shards, each with a positive weight")
    shards_json = json.dumps(
        [{"id": shard, "weight": weight} for shard, weight in weights.items()]
    )

    def score_shard(shard: Column) -> Column:
        hash_bits = shiftrightunsigned(xxhash64(key.cast("string"), shard["id"]), 12)
        score = -ln((hash_bits + 0.5) / 2.0**52) / shard["weight"]
        return struct(score.alias("wait"), shard["id"].alias("id"))

    shard_array = from_json(lit(shards_json), "array<struct<id int, weight double>>")
    return array_min(transform(shard_array, score_shard))["id"]


def assign_shards(df: DataFrame, shards: ShardSpec, key: str = "doc_id") -> DataFrame:
    """Add a `shard` column without a shuffle.

    Assignment depends only on the key, so equal keys (including nulls) share a shard regardless of
    text length or missing text. Empty input returns no rows, and an existing `shard` column is
    overwritten.
    """
    return with_struct_fields(df, struct(shard_of(col(key), shards).alias("shard")))


def plan_resharding(
    df: DataFrame, old_shards: ShardSpec, new_shards: ShardSpec, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that resharding would move, with their `old_shard` and `new_shard`."""
    old_shard = shard_of(col(key), old_shards)
    new_shard = shard_of(col(key), new_shards)
    assignments_df = with_struct_fields(
        df, struct(old_shard.alias("old_shard"), new_shard.alias("new_shard"))
    )
    return assignments_df.filter(col("old_shard") != col("new_shard"))


def write_shards(
    df: DataFrame, output_dir: str, shards: ShardSpec, key: str = "doc_id"
) -> None:
    """Write Parquet partitioned by shard to `output_dir/shard=N`.

    `output_dir` must not already exist. Large shards are split across multiple tasks.
    """
    sharded_df = assign_shards(df, shards, key).hint("rebalance", "shard")
    sharded_df.write.partitionBy("shard").parquet(output_dir)


def assign_slots(sharded_df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Add `slot`: a contiguous, zero-based row number within each shard, ordered by key.

    Null keys sort first, and rows with equal keys get adjacent slots in unspecified order. Shards,
    and even rows with the same key, are split into range partitions that are numbered in parallel
    and then offset by the row counts of the preceding partitions. The input is checkpointed, so
    drop text columns first.
    """
    packed_df = sharded_df.select(
        "shard", col(key).alias("key"), struct("*").alias("row")
    )
    # Checkpoint to keep the tiebreaker stable, since a retried task may read rows in another order.
    checkpointed_df = materialize(
        packed_df.withColumn("tie", monotonically_increasing_id())
    )
    sort_cols = ("shard", "key", "tie")
    partitioned_df = checkpointed_df.repartitionByRange(
        *sort_cols
    ).sortWithinPartitions(*sort_cols)
    partitioned_df = partitioned_df.select(
        "shard", "row", spark_partition_id().alias("range")
    )
    numbered_df = with_local_row_number(partitioned_df, "number", ["shard"], "range")
    row_with_slot = col("row").withField("slot", col("number") - 1)
    return numbered_df.select(row_with_slot.alias("row")).select("row.*")
