"""Exact counts of high-cardinality integer pairs, packed to reduce shuffle size.

Most pairs occur once per task, so with one row each the row overhead would exceed the data. Pairs
are instead bucketed by key into lanes, and those with the same lane and count are packed into one
sorted, varint-encoded binary value. Spark then groups the packed rows by lane.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ingestlens.llm.words import to_binary_array, flatten_to_bytes

PACKED_COUNTS_SCHEMA = "lane long, count long, pairs binary"

# Lanes are packed in this many passes to reduce peak memory while sorting.
_TURNS = 4
# Each varint byte holds seven data bits; the high bit marks the value's last byte.
_VARINT_WIDTH_LIMITS = np.array([2**bits for bits in range(7, 64, 7)], np.uint64)


class PairCounts(NamedTuple):
    """Parallel arrays of (`context`, `suffix`) pairs, with each pair's hash `key` and `count`."""

    context: np.ndarray
    suffix: np.ndarray
    key: np.ndarray
    count: np.ndarray


def merge_counts(partial_counts: Iterable[PairCounts]) -> PairCounts:
    """Merge one or more partial counts, summing by key."""
    contexts, suffixes, keys, counts = zip(*partial_counts)
    keys = np.concatenate(keys)
    order = keys.argsort()
    keys = keys[order]
    starts = np.flatnonzero(_run_start_mask(keys))
    counts = np.add.reduceat(np.concatenate(counts)[order], starts)
    keys, order = keys[starts], order[starts]
    return PairCounts(
        np.concatenate(contexts)[order], np.concatenate(suffixes)[order], keys, counts
    )


def pack_counts(
    partial_counts: Iterable[PairCounts], lanes: int
) -> Iterator[pa.RecordBatch]:
    """Merge one or more partial counts and yield them as `PACKED_COUNTS_SCHEMA` batches."""
    assignments = [
        (partial, (partial.key % lanes % _TURNS).astype(np.int8))
        for partial in partial_counts
    ]
    for pass_id in range(_TURNS):
        selections = (
            (partial, np.flatnonzero(pass_ids == pass_id))
            for partial, pass_ids in assignments
        )
        subsets = (
            PairCounts(*(column[idx] for column in partial))
            for partial, idx in selections
        )
        yield _to_packed_batch(merge_counts(subsets), lanes)


def unpack_counts(
    packed_batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode a `PACKED_COUNTS_SCHEMA` batch into context, suffix and count arrays."""
    data, offsets = flatten_to_bytes(packed_batch["pairs"])
    values, starts = _decode_varints(data)
    bounds = starts.searchsorted(offsets) // 2
    sizes = np.diff(bounds)
    prefix_sums = np.append(0, np.cumsum(values[::2]))
    context = prefix_sums[1:] - prefix_sums[bounds[:-1]].repeat(sizes)
    return context, values[1::2], packed_batch["count"].to_numpy().repeat(sizes)


def _to_packed_batch(pair_counts: PairCounts, lanes: int) -> pa.RecordBatch:
    """Pack pairs into one row per lane and count, delta-encoding the contexts within each row."""
    lane = pair_counts.key % lanes
    order = np.lexsort((pair_counts.context, pair_counts.count, lane))
    lane = lane[order]
    count = pair_counts.count[order]
    context = pair_counts.context[order]
    is_group_start = _run_start_mask(lane) | _run_start_mask(count)
    deltas = np.where(is_group_start, context, context - np.roll(context, 1))
    data, offsets = _encode_varints(
        np.column_stack([deltas, pair_counts.suffix[order]]).ravel()
    )
    pairs = to_binary_array(data, offsets[::2][np.append(is_group_start, True)]).cast(
        pa.binary()
    )
    return pa.record_batch(
        {"lane": lane[is_group_start], "count": count[is_group_start], "pairs": pairs}
    )


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values."""
    return np.diff(values, prepend=~values[:1]) != 0


def _encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode integers as varints, returning the bytes and their boundary offsets."""
    remaining = values.view(np.uint64)
    offsets = np.append(
        0, np.cumsum(1 + _VARINT_WIDTH_LIMITS.searchsorted(remaining, "right"))
    )
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(remaining):
        data[positions] = remaining.astype(np.uint8) & 127
        has_more = remaining > 127
        remaining = remaining[has_more] >> np.uint64(7)
        positions = positions[has_more] + 1
    data[offsets[1:] - 1] |= 128
    return data, offsets


def _decode_varints(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode varints, returning the integers and their boundary offsets in `data`."""
    offsets = np.append(0, np.flatnonzero(data > 127) + 1)
    widths = np.diff(offsets)
    values = np.zeros(len(widths), np.int64)
    for byte_index in range(widths.max(initial=0)):
        idx = np.flatnonzero(widths > byte_index)
        values[idx] |= (data[offsets[idx] + byte_index] & 127).astype(
            np.int64
        ) << 7 * byte_index
    return values, offsets
