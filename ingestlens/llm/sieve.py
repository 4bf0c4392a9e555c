"""A Bloom filter that discards most non-matching keys before a join."""

from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, call_function, col, lit, shiftright

_BITS_PER_KEY = 64
# Cap the filter at 32 MB. Beyond that, extra keys only let more false positives reach the join.
_MOST_CELLS = 2**22


@dataclass(frozen=True)
class Sieve:
    """A broadcast, blocked Bloom filter.

    Each key sets two bits in one of the 64-bit `cells`. Keys must be uniformly distributed hashes.
    """

    cells: Broadcast | None

    @classmethod
    def of(cls, keys_df: DataFrame, count: int) -> "Sieve":
        """Build a filter from a single-column DataFrame of `count` integer keys."""
        if not count:
            return cls(None)
        n_cells = min(1 << (count * _BITS_PER_KEY // 64).bit_length(), _MOST_CELLS)
        key, one = col("key"), lit(1).cast("long")
        bit_positions = (
            shiftright(key, shift).bitwiseAND(63).cast("int") for shift in (0, 6)
        )
        first_mask, second_mask = (
            call_function("shiftleft", one, position) for position in bit_positions
        )
        keys_by_cell = keys_df.toDF("key").groupBy(
            shiftright(key, 12).bitwiseAND(n_cells - 1).cast("int")
        )
        cell_masks = keys_by_cell.agg(
            bit_or(first_mask.bitwiseOR(second_mask))
        ).toArrow()
        cells = np.zeros(n_cells, np.int64)
        cells[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()
        return cls(keys_df.sparkSession.sparkContext.broadcast(cells))

    def passes(self, keys: np.ndarray) -> np.ndarray:
        """Test each key for membership, with occasional false positives but no false negatives."""
        if self.cells is None:
            return np.zeros(len(keys), bool)
        cells = self.cells.value
        cell = cells[keys >> 12 & len(cells) - 1]
        return (cell >> (keys & 63) & cell >> (keys >> 6 & 63) & 1).astype(bool)

    def release(self) -> None:
        """Destroy the broadcast. Call only after all results that depend on it are materialized."""
        if self.cells is not None:
            self.cells.destroy()
