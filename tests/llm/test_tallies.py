from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from ingestlens.llm.tallies import PairCounts, pack_counts, unpack_counts

BOUNDARY_VALUES = [0, 1, 127, 128, 2**14 - 1, 2**14, 2**56, 2**63 - 1, -1, -(2**63)]
int64_values = st.sampled_from(BOUNDARY_VALUES) | st.integers(-(2**63), 2**63 - 1)


def make_tally(pairs, keys):
    rows = [(*pair, keys.setdefault(pair, len(keys) - 5), 1) for pair in pairs]
    return PairCounts(*np.array(rows, np.int64).reshape(-1, 4).T)


@given(st.lists(st.tuples(int64_values, int64_values), max_size=80), st.integers(1, 5))
def test_pack_round_trip_returns_distinct_pairs_with_counts(pairs, num_partitions):
    keys = {}
    partial_counts = [make_tally(pairs, keys), make_tally(pairs[::3], keys)]
    packed = pa.concat_batches(pack_counts(partial_counts, num_partitions))
    expected = [(*pair, count) for pair, count in Counter(pairs + pairs[::3]).items()]
    assert sorted(zip(*unpack_counts(packed))) == sorted(expected)
    for row_index, partition_id in enumerate(packed["lane"].to_pylist()):
        contexts, suffixes, _ = unpack_counts(packed.slice(row_index, 1))
        assert {keys[pair] % num_partitions for pair in zip(contexts, suffixes)} == {
            partition_id
        }


def test_small_integer_pair_packs_into_two_bytes_regardless_of_count():
    pairs = [(context, suffix) for context in range(1000) for suffix in range(20)]
    packed = pa.concat_batches(
        pack_counts([make_tally(pairs + [(0, 0)] * 50_000, {})], lanes=4)
    )
    assert sum(map(len, packed["pairs"].to_pylist())) == 2 * len(pairs)
