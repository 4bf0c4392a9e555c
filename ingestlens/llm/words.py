"""Vectorized tokenization into flat arrays, for operators that work on Arrow batches."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, struct

from ingestlens.llm.columns import WHITE_SPACE

# Intermediate arrays take tens of bytes per byte of text, so split batches into blocks this size.
BLOCK_BYTES = 2 * 1024 * 1024

SPACE = ord(" ")

# Translation tables for two tokenization modes. Each lowercases A-Z and maps separators to spaces.
_LOWERCASE_TABLE = bytes(range(256)).lower()
WHITE_SPACE_SPLIT_TABLE = bytes(
    SPACE if chr(byte) in WHITE_SPACE else byte for byte in _LOWERCASE_TABLE
)
PUNCTUATION_SPLIT_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else SPACE for byte in _LOWERCASE_TABLE
)


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts. `data` holds all the words, each followed by one space.

    Word `i` begins at byte `starts[i]`, and text `t` spans words `bounds[t]` to `bounds[t + 1]`.
    """

    data: bytes
    starts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, split_table: bytes = WHITE_SPACE_SPLIT_TABLE
    ) -> "Words":
        raw, offsets = flatten_to_bytes(texts)
        normalized = np.frombuffer(raw.tobytes().translate(split_table), np.uint8)
        normalized = np.insert(normalized, offsets[1:], SPACE)
        keep_mask = normalized != SPACE
        word_ends = np.flatnonzero(keep_mask[:-1] & ~keep_mask[1:]) + 1
        keep_mask[word_ends] = True
        data = normalized[keep_mask]
        starts = np.append(0, np.flatnonzero(data == SPACE) + 1)
        return cls(
            data.tobytes(),
            starts,
            word_ends.searchsorted(offsets + np.arange(len(offsets))),
        )

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index in it."""
        encoded = to_binary_array(self.data, self.starts).dictionary_encode()
        return pc.binary_slice(encoded.dictionary, 0, -1), encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        vocabulary, indices = self.distinct()
        return np.fromiter(
            map(xxhash.xxh64_intdigest, vocabulary.to_numpy(False)), "u8"
        )[indices]

    def passages(self, start: np.ndarray, stop: np.ndarray) -> Iterator[bytes]:
        """Return the space-joined words in each range from `start` to `stop` (exclusive)."""
        slices = map(
            slice, self.starts[start].tolist(), (self.starts[stop] - 1).tolist()
        )
        return map(self.data.__getitem__, slices)


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated bytes and boundary offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array. The inverse of `flatten_to_bytes`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lookup_vocabulary_indices(vocabulary: pa.Array, words: pa.Array) -> np.ndarray:
    """Return each word's index in `vocabulary`, or -1 if it is missing."""
    return pc.index_in(words, vocabulary).fill_null(-1).to_numpy()


def records(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def group_into_lists(values: pa.Array, list_indices: np.ndarray, size: int) -> pa.Array:
    """Group `values` into `size` lists according to `list_indices`."""
    order = np.argsort(list_indices, kind="stable")
    offsets = list_indices[order].searchsorted(np.arange(size + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values.take(order))


def iter_block_slices(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield row slices of about `size` bytes each. A single text is never split."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy())
    block_starts = np.flatnonzero(np.diff(ends // size, prepend=-1)).tolist()
    yield from map(slice, block_starts, [*block_starts[1:], len(texts)])
    # Workers are reused across tasks and would otherwise retain their peak memory allocation.
    pa.default_memory_pool().release_unused()


def map_texts(
    func: Callable[..., pa.Array],
    result_type: str,
    text: Column,
    *extra_cols: Column,
    size: int = BLOCK_BYTES,
) -> Column:
    """Apply `func` to `text` and any `extra_cols` as an Arrow UDF, one block at a time."""

    def map_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for block in iter_block_slices(columns[0], size):
                yield func(*(column[block] for column in columns))

    inputs = (text.cast("string"), *extra_cols)
    input_struct = struct(
        *(column.alias(f"input_{n}") for n, column in enumerate(inputs))
    )
    return arrow_udf(map_blocks, result_type)(input_struct)
