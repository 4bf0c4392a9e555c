import itertools
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, collect_list, sort_array

from ingestlens.llm.components import find_connected_components
from ingestlens.llm.hamming import (
    BitBlock,
    compute_bit_statistics,
    choose_thresholds,
    find_hamming_pairs,
    group_bits,
)
from ingestlens.llm.simhash import drop_near_duplicates, find_near_duplicates, simhash
from tests.llm import plainly
from tests.llm.corpus import (
    make_documents,
    generate_prose,
    same_rows,
    with_edge_case_rows,
)


def make_fingerprints(spark, values):
    signed = np.array(sorted(values), np.uint64).view(np.int64).tolist()
    return (
        spark.createDataFrame([(value,) for value in signed], "fingerprint long"),
        signed,
    )


def flip_random_bits(rng, value, bits, count):
    return value ^ sum(1 << bit for bit in rng.sample(bits, count))


@pytest.fixture(scope="module")
def rows_with_copies():
    rng = random.Random(1)
    originals = [generate_prose(rng, 600) for _ in range(12)]
    edited = [
        f"{text} {generate_prose(rng, n)}"
        for text in originals[:6]
        for n in range(1, 9)
    ]
    return with_edge_case_rows([*edited, *originals, originals[-1].upper(), "a b c d"])


def test_near_duplicates_match_brute_force(spark, joins, rows_with_copies):
    actual = find_near_duplicates(make_documents(spark, rows_with_copies)).collect()
    expected = plainly.near_duplicates(rows_with_copies)
    assert same_rows(
        [(r.doc_id, r.fingerprint % 2**64, r.component_id) for r in actual], expected
    )
    assert len({row.component_id for row in actual}) < len(
        {row.fingerprint for row in actual}
    )


def test_deduplication_keeps_one_row_per_component(spark, joins, rows_with_copies):
    rows = [*rows_with_copies, (None, "without any id"), (None, "without any id")]
    reference_rows = plainly.near_duplicates(rows)
    components = plainly.groups(
        [fingerprint for _, fingerprint, _ in reference_rows], 2
    )
    deduplicated = drop_near_duplicates(make_documents(spark, rows)).collect()
    assert same_rows(
        [
            (row.doc_id, min(components[plainly.simhash(row.text)]))
            for row in deduplicated
        ],
        {
            (min_id, min(components[fingerprint]))
            for _, fingerprint, min_id in reference_rows
        },
    )


@pytest.mark.parametrize("shingle", [1, 3, 5])
def test_simhash_handles_very_long_texts(spark, shingle):
    texts = ["a b", generate_prose(random.Random(2), 80_000), "", "a b c d e f"]
    actual = (
        make_documents(spark, texts)
        .coalesce(1)
        .select(simhash(col("text"), shingle))
        .collect()
    )
    assert [value % 2**64 for (value,) in actual] == [
        plainly.simhash(t, shingle) for t in texts
    ]


@pytest.mark.parametrize(
    "distance, probe_cost", [(0, 8), (1, 0.1), (2, 8), (2, 0.01), (3, 0.5)]
)
def test_finds_all_hamming_pairs_regardless_of_thresholds(spark, distance, probe_cost):
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    values = {
        flip_random_bits(rng, c, range(64), rng.randint(0, 3)) for c in centres * 15
    }
    values |= {
        flip_random_bits(rng, centres[5], range(0, 64, 5), 1 + n % 4)
        for n in range(400)
    }
    fingerprints_df, signed = make_fingerprints(spark, values)
    pairs = itertools.combinations(sorted(signed, reverse=True), 2)
    expected = {(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance}
    assert (
        set(
            map(
                tuple,
                find_hamming_pairs(fingerprints_df, distance, probe_cost).collect(),
            )
        )
        == expected
    )


def test_skewed_block_is_skipped_and_its_threshold_reallocated(spark):
    rng = random.Random(3)
    skewed_values = {rng.getrandbits(42) << 21 for _ in range(1000)}
    outlier = rng.getrandbits(63) | 1
    blocks = [BitBlock(n, tuple(range(21 * n, 21 * n + 21 + n // 2))) for n in range(3)]
    fingerprints_df, _ = make_fingerprints(spark, skewed_values | {outlier})
    plans = choose_thresholds(fingerprints_df, 1001, [blocks], distance=2).groupBy(
        "fingerprint"
    )
    plans = dict(plans.agg(sort_array(collect_list("choice"))).collect())
    assert [divmod(choice, 64) for choice in plans.pop(outlier)] == [
        (0, 0),
        (1, 0),
        (2, 0),
    ]
    assert {tuple(divmod(c, 64) for c in plan) for plan in plans.values()} == {
        ((1, 1), (2, 0))
    }


def test_correlated_bits_are_grouped(spark):
    rng = random.Random(4)
    odd_bits = int("10" * 32, 2)
    values = {
        rng.getrandbits(64) & ~odd_bits | rng.choice([0, odd_bits]) for _ in range(500)
    }
    row_count, correlation = compute_bit_statistics(make_fingerprints(spark, values)[0])
    assert row_count == 500
    assert group_bits(correlation, 2) == [
        tuple(range(1, 64, 2)),
        tuple(range(0, 64, 2)),
    ]
    assert sorted(itertools.chain(*group_bits(correlation, 3))) == list(range(64))


def test_connected_components_of_long_chain_and_star_graph(spark, joins):
    chain = random.Random(5).sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((5000, leaf) for leaf in range(1000, 2000))]
    edges_df = spark.createDataFrame(
        [sorted(edge)[::-1] for edge in edges * 2], "high long, low long"
    )
    expected = [(n, 0) for n in range(1, 300)] + [
        (n, 1000) for n in [*range(1001, 2000), 5000]
    ]
    assert same_rows(find_connected_components(edges_df).collect(), expected)
