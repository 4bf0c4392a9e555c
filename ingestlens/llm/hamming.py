"""Hamming-distance self-join using the generalised pigeonhole principle (Qin et al., 2018).

Split 64 bits into m blocks and assign each a threshold of at least -1. If the thresholds sum to
`distance - m + 1`, two fingerprints within `distance` are within the threshold on at least one
block. Each fingerprint can therefore choose its own thresholds, skip blocks where it falls in a hot
bucket, and still find all its neighbours.

There is one layout for each m from 1 to `distance + 1`. Many narrow blocks need the fewest probes,
while wider blocks produce fewer false-positive candidates as the table grows. The single-block
layout produces none, which bounds the work per fingerprint regardless of bucket skew.
"""

import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    bit_count,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from ingestlens.llm.frames import materialize_lookup
from ingestlens.operators.reuse import (
    broadcast_if_small,
    join_lookup,
    materialize_and_observe,
)

FINGERPRINT_BITS = 64
# Shuffling and sorting one probe costs about as much as verifying this many candidates.
PROBE_COST = 8
# Thresholds that need more probes than this are excluded. A threshold of 0 is always allowed.
_MAX_PROBES = 50_000


@dataclass(frozen=True)
class BitBlock:
    number: int
    bits: tuple[int, ...]

    def probe_count(self, threshold: int) -> int:
        return sum(
            math.comb(len(self.bits), n_flips) for n_flips in range(threshold + 1)
        )

    def flips(self, threshold: int) -> Iterator[int]:
        """Yield every mask with at most `threshold` of this block's bits set."""
        for n_flips in range(threshold + 1):
            yield from map(_bit_mask, itertools.combinations(self.bits, n_flips))


def find_hamming_pairs(
    fingerprints: DataFrame, distance: int, probe_cost: float = PROBE_COST
) -> DataFrame:
    """Return the pairs of `fingerprint` values (`high` > `low`) within Hamming `distance`.

    The values must be distinct and cheap to read repeatedly. A pair may appear once per block.
    """
    if not 0 <= distance < FINGERPRINT_BITS:
        raise ValueError(f"the distance must be from 0 to {FINGERPRINT_BITS - 1}")
    n_fingerprints, correlation = compute_bit_statistics(fingerprints)
    block_ids = itertools.count()
    layouts = [
        [BitBlock(next(block_ids), bits) for bits in group_bits(correlation, n_blocks)]
        for n_blocks in range(1, distance + 2)
    ]
    blocks = list(itertools.chain(*layouts))
    choices = choose_thresholds(
        fingerprints, n_fingerprints, layouts, distance, probe_cost
    )
    choices, used_choices = materialize_and_observe(choices, collect_set("choice"))
    used_choices = {choice: divmod(choice, FINGERPRINT_BITS) for choice in used_choices}
    flip_masks = [
        (choice, block_id, _bit_mask(blocks[block_id].bits), flip_mask)
        for choice, (block_id, threshold) in used_choices.items()
        for flip_mask in blocks[block_id].flips(threshold)
    ]
    columns = np.array(flip_masks, np.int64).reshape(-1, 4).T
    flip_masks = pa.table(list(columns), ["choice", "part", "mask", "flip"])
    flip_masks = choices.sparkSession.createDataFrame(flip_masks)
    fingerprint = col("fingerprint")
    probes = choices.join(
        broadcast_if_small(flip_masks, columns.shape[1]), "choice"
    ).select(
        fingerprint.alias("high"),
        "part",
        fingerprint.bitwiseAND(col("mask")).bitwiseXOR(col("flip")).alias("bucket"),
    )
    index = _build_index(fingerprints, blocks).filter(
        col("part").isin([n for n, _ in used_choices.values()])
    )
    high, low = col("high"), col("low")
    return (
        probes.join(index.withColumnRenamed("fingerprint", "low"), ["part", "bucket"])
        .filter((high > low) & (bit_count(high.bitwiseXOR(low)) <= distance))
        .select(high, low)
    )


def compute_bit_statistics(fingerprints: DataFrame) -> tuple[int, np.ndarray]:
    """Return the number of fingerprints and the absolute correlation matrix of their bits."""
    dim = FINGERPRINT_BITS + 1

    def count_cooccurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cooccurrences = np.zeros((dim, dim))
        for batch in batches:
            # An extra always-set bit lets the same product give the row count and per-bit counts.
            bits = np.ones((batch.num_rows, dim))
            bits[:, :FINGERPRINT_BITS] = (
                batch[0].to_numpy()[:, None] >> np.arange(FINGERPRINT_BITS)
            ) & 1
            cooccurrences += bits.T @ bits
        yield pa.record_batch(
            {"cell": np.arange(dim * dim), "n": cooccurrences.ravel()}
        )

    counts = fingerprints.select("fingerprint").mapInArrow(
        count_cooccurrences, "cell long, n double"
    )
    counts = counts.groupBy("cell").sum("n").toArrow()
    cooccurrences = np.zeros((dim, dim))
    cooccurrences.flat[counts[0].to_numpy()] = counts[1].to_numpy()
    n_fingerprints = int(cooccurrences[FINGERPRINT_BITS, FINGERPRINT_BITS])
    freqs = cooccurrences / max(n_fingerprints, 1)
    covariance = (freqs - np.outer(freqs[FINGERPRINT_BITS], freqs[FINGERPRINT_BITS]))[
        :FINGERPRINT_BITS, :FINGERPRINT_BITS
    ]
    stddev = np.sqrt(covariance.diagonal().clip(1e-12))
    return n_fingerprints, np.abs(covariance) / np.outer(stddev, stddev)


def group_bits(correlation: np.ndarray, n_groups: int) -> list[tuple[int, ...]]:
    """Split the bits into `n_groups` evenly sized groups, greedily adding the most correlated bit.

    This confines skew to a single block, which a threshold of -1 can then skip.
    """
    unassigned = list(range(FINGERPRINT_BITS))
    groups = []
    for remaining_groups in range(n_groups, 0, -1):
        group = []
        for _ in range(len(unassigned) // remaining_groups):
            scores = correlation[np.ix_(unassigned, group or unassigned)].sum(axis=1)
            group.append(unassigned.pop(scores.argmax()))
        groups.append(tuple(sorted(group)))
    return groups


def choose_thresholds(
    fingerprints: DataFrame,
    n_fingerprints: int,
    layouts: Sequence[Sequence[BitBlock]],
    distance: int,
    probe_cost: float = PROBE_COST,
) -> DataFrame:
    """Return one row per `fingerprint` and probed block; `choice` is block number * 64 + threshold.

    The cost model assumes each probe hits a bucket of average size. A hot bucket adds its exact row
    count once, and once more for each additional bit of distance probed.
    """
    blocks = list(itertools.chain(*layouts))
    index = _build_index(fingerprints, blocks)
    avg_bucket_sizes = [n_fingerprints / 2 ** len(block.bits) for block in blocks]
    is_hot = col("count") > 4 * (
        lit(avg_bucket_sizes)[col("part").cast("int")] + probe_cost
    )
    hot_buckets = index.groupBy("part", "bucket").count().filter(is_hot)
    hot_bucket_sizes = (
        join_lookup(index, hot_buckets, ["part", "bucket"])
        .groupBy("fingerprint")
        .agg(map_from_entries(collect_list(struct("part", "count"))).alias("crowds"))
    )

    def estimate_costs(block: BitBlock) -> Column:
        hot_bucket_size = coalesce(
            try_element_at("crowds", lit(block.number).cast("long")), lit(0)
        )
        costs = [
            (
                hot_bucket_size * (threshold + 1)
                + n_probes * (probe_cost + avg_bucket_sizes[block.number])
                if (n_probes := block.probe_count(threshold)) <= _MAX_PROBES
                else lit(math.inf)
            )
            for threshold in range(-1, distance + 1)
        ]
        return struct(lit(block.number).alias("part"), array(*costs).alias("costs"))

    plans = transform(
        array(*(array(*map(estimate_costs, layout)) for layout in layouts)),
        lambda layout_costs: _min_cost_thresholds(layout_costs, distance),
    )
    best_choices = array_min(plans)["choices"]
    # Fingerprints with no hot buckets all have the same cost estimates, so they share one plan.
    no_skew_df = fingerprints.sparkSession.sql(
        "SELECT CAST(NULL AS map<long, long>) AS crowds"
    )
    (default_choices,) = no_skew_df.select(best_choices).first()
    choices = when(col("crowds").isNull(), lit(default_choices)).otherwise(best_choices)
    joined = fingerprints.join(
        materialize_lookup(hot_bucket_sizes, size("crowds")), "fingerprint", "left"
    )
    return joined.select("fingerprint", explode(choices).alias("choice"))


def _min_cost_thresholds(layout_costs: Column, distance: int) -> Column:
    """Find the minimum-cost thresholds for a layout by dynamic programming.

    Allocates `distance + 1` units across the blocks, where each block uses threshold + 1 units.
    After each block, entry u of the DP table is the cheapest plan that uses u units.
    """

    def make_plan(cost: Column, choices: Column) -> Column:
        return struct(cost.alias("cost"), choices.alias("choices"))

    def add_block(dp: Column, block_costs: Column) -> Column:
        def extend_plan(prev_plan: Column, units: Column) -> Column:
            extended = array_append(
                prev_plan["choices"], block_costs["part"] * FINGERPRINT_BITS + units - 1
            )
            choices = when(units > 0, extended).otherwise(prev_plan["choices"])
            return make_plan(prev_plan["cost"] + block_costs["costs"][units], choices)

        def find_best_plan(_: Column, budget: Column) -> Column:
            candidates = transform(
                sequence(lit(0), budget), lambda u: extend_plan(dp[budget - u], u)
            )
            return array_min(candidates)

        return transform(dp, find_best_plan)

    empty_choices = array().cast("array<int>")
    initial_plans = [
        make_plan(lit(math.inf if budget else 0.0), empty_choices)
        for budget in range(distance + 2)
    ]
    return aggregate(layout_costs, array(*initial_plans), add_block)[distance + 1]


def _build_index(fingerprints: DataFrame, blocks: Sequence[BitBlock]) -> DataFrame:
    buckets = array(
        *(col("fingerprint").bitwiseAND(_bit_mask(block.bits)) for block in blocks)
    )
    index = fingerprints.select(
        "fingerprint", posexplode(buckets).alias("part", "bucket")
    )
    return index.withColumn("part", col("part").cast("long"))


def _bit_mask(bits: Sequence[int]) -> int:
    """Return a signed 64-bit integer with only the given bits set."""
    return sum(-(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit for bit in bits)
