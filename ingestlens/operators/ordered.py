"""Running aggregates, row numbering and as-of joins over sequences too large for one task.

A window function processes each group in a single task, or the whole table if unpartitioned. These
operators split a sequence into blocks of consecutive rows instead. Each block is aggregated to one
row, those summaries give each block a prefix aggregate over all preceding blocks, and the window
then runs on each block independently.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
)

from ingestlens.functions.columns import ColumnOrName, as_column
from ingestlens.functions.times import window_number
from ingestlens.operators.reuse import join_lookup, materialize, materialize_and_observe

_BLOCK_COL = "_block"
_BLOCK_NUMBER_COL = "_block_number"
_IS_ROW_COL = "_is_row"
_BLOCK_BITS = 14

BLOCK_ROWS = 2**_BLOCK_BITS


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative `aggregate` of `value`; null if the window frame is empty.

    The aggregate must accept its own results as input, as `sum`, `min`, `max` and sketch unions
    do. The current row is excluded if `inclusive` is false.
    """

    aggregate: Callable[[str], Column]
    value: ColumnOrName
    inclusive: bool = True


def row_number() -> RunningAggregate:
    """Return a running aggregate that computes the 1-based row number."""
    return RunningAggregate(F.sum, lit(1))


def position_block(position: ColumnOrName) -> Column:
    """Bucket positions that are unique within a sequence into blocks of 16,384 consecutive values."""
    return shiftright(position, _BLOCK_BITS)


def with_running_aggregates(
    rows: DataFrame,
    *,
    by: Sequence[str] = (),
    order: Sequence[str],
    block: Column | None = None,
    sparse: bool = False,
    reverse: bool = False,
    **specs: RunningAggregate,
) -> DataFrame:
    """Add a running aggregate column per entry in `specs`, grouped by `by` and sorted by `order`.

    `block` must be non-decreasing in `order` and must bound the rows per block, e.g.
    `position_block` of a line number, or the hour for rows pre-aggregated to one per tick. If it is
    omitted, rows are sorted and split into even blocks, at the cost of a shuffle and a checkpoint.
    Rows that tie on `order` are then sorted by one task, so end `order` with a unique column.

    Set `sparse` if the number of blocks grows with the data, or if gaps can leave them nearly
    empty. The block summaries may then be too many for one task, so they are split into a second
    level of blocks. If `block` is omitted, the row count determines whether that level is used.
    """
    rows = rows.withColumns(
        {name: as_column(spec.value) for name, spec in specs.items()}
    )
    if block is None:
        # Range boundaries are resampled on every evaluation, so checkpoint before reading twice.
        default_block = position_block(monotonically_increasing_id())
        with_blocks = _range_sort(rows, [*by, *order]).withColumn(
            _BLOCK_COL, default_block
        )
        size_checks = array(
            F.max(_BLOCK_COL) > F.min(_BLOCK_COL), count("*") > BLOCK_ROWS**2
        )
        rows, (needs_prefixes, sparse) = materialize_and_observe(
            with_blocks, size_checks
        )
    else:
        rows = rows.withColumn(_BLOCK_COL, block)
        needs_prefixes = True

    direction = desc if reverse else asc
    window_input = rows.withColumn(_IS_ROW_COL, lit(True))
    if needs_prefixes:
        prefixes = _block_prefix_aggregates(rows, by, specs, sparse, reverse)
        window_input = window_input.unionByName(prefixes, allowMissingColumns=True)
    block_window = Window.partitionBy(*by, _BLOCK_COL).orderBy(
        _IS_ROW_COL, *map(direction, order)
    )
    running_cols = {
        name: spec.aggregate(name).over(
            block_window.rowsBetween(
                Window.unboundedPreceding, 0 if spec.inclusive else -1
            )
        )
        for name, spec in specs.items()
    }
    return (
        window_input.withColumns(running_cols)
        .filter(_IS_ROW_COL)
        .drop(_BLOCK_COL, _IS_ROW_COL)
    )


def accumulate_over_windows(
    windows: DataFrame, duration: timedelta, **specs: RunningAggregate
) -> DataFrame:
    """Add running aggregates to a table with one row per time window, ordered by start time `at`."""
    block = position_block(window_number("at", duration))
    return with_running_aggregates(windows, order=["at"], block=block, **specs)


def with_local_row_number(
    rows: DataFrame, output_col: str, by: Sequence[str], split_col: str
) -> DataFrame:
    """Add a 1-based row number per group in physical row order, without a shuffle.

    Rows that share `by` and `split_col` must be contiguous within one partition, like the lines of
    a file split. Splits are numbered in ascending order. `rows` is evaluated exactly once.
    """
    checkpointed = materialize(
        rows.withColumn(output_col, monotonically_increasing_id())
    )
    cumulative_count = F.sum(count("*")).over(
        Window.partitionBy(*by).orderBy(split_col)
    )
    offsets = checkpointed.groupBy(*by, split_col).agg(
        (cumulative_count - F.max(output_col)).alias("_shift")
    )
    with_offsets = join_lookup(checkpointed, offsets, [*by, split_col])
    return with_offsets.withColumn(output_col, col(output_col) + col("_shift")).drop(
        "_shift", split_col
    )


def with_global_row_number(
    rows: DataFrame, output_col: str, order: Sequence[str]
) -> DataFrame:
    """Add a global 1-based row number sorted by `order`, using a single shuffle."""
    sorted_rows = _range_sort(rows, order).withColumn(_BLOCK_COL, spark_partition_id())
    return with_local_row_number(sorted_rows, output_col, [], _BLOCK_COL)


def asof_join_forward(
    rows: DataFrame,
    right: DataFrame,
    *,
    by: Sequence[str] = (),
    on: str,
    strictly: bool,
    block: Column | None = None,
    sparse: bool = False,
) -> DataFrame:
    """As-of join each row to the nearest `right` row at or after it, added as the struct `next`.

    Both sides must have the join keys `by` and the ordering column `on`. If `strictly`, exact
    matches on `on` are excluded. Ties go to the `right` row whose remaining columns sort first, and
    `next` is null if there is no match. The two sides are unioned into one sequence to avoid
    generating row pairs; `block` and `sparse` partition it as in `with_running_aggregates`.
    """
    value_cols = [name for name in right.columns if name not in (*by, on)]
    combined = rows.unionByName(
        right.select(*by, on, struct(on, *value_cols).alias("next")),
        allowMissingColumns=True,
    )
    # The sort is descending, so at equal positions the side flagged true comes first.
    flagged = combined.withColumn("_first", col("next").isNull() == strictly)
    matched = with_running_aggregates(
        flagged,
        by=by,
        order=[on, "_first"],
        block=block,
        sparse=sparse,
        reverse=True,
        next=RunningAggregate(F.min, "next"),
    )
    return matched.filter(col("_first") == strictly).drop("_first")


def _range_sort(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    return rows.repartitionByRange(*order).sortWithinPartitions(*order)


def _block_prefix_aggregates(
    rows: DataFrame,
    by: Sequence[str],
    specs: Mapping[str, RunningAggregate],
    sparse: bool,
    reverse: bool,
) -> DataFrame:
    """Return one row per block aggregating all preceding blocks, omitting each group's first."""
    # Each level counts preceding blocks in its own column to identify the first block.
    count_col = "_earlier_sparse_blocks" if sparse else "_earlier_blocks"
    aggregates = {name: spec.aggregate for name, spec in specs.items()}
    summaries = rows.groupBy(*by, col(_BLOCK_COL).alias(_BLOCK_NUMBER_COL)).agg(
        lit(1).alias(count_col),
        *(agg_fn(name).alias(name) for name, agg_fn in aggregates.items()),
    )
    aggregates[count_col] = F.sum
    if sparse:
        prefix_specs = {
            name: RunningAggregate(agg_fn, name, inclusive=False)
            for name, agg_fn in aggregates.items()
        }
        parent_block = position_block(_BLOCK_NUMBER_COL)
        prefixes = with_running_aggregates(
            summaries,
            by=by,
            order=[_BLOCK_NUMBER_COL],
            block=parent_block,
            reverse=reverse,
            **prefix_specs,
        )
    else:
        group_window = Window.partitionBy(*by).orderBy(
            desc(_BLOCK_NUMBER_COL) if reverse else _BLOCK_NUMBER_COL
        )
        preceding_blocks = group_window.rowsBetween(Window.unboundedPreceding, -1)
        prefixes = summaries.withColumns(
            {
                name: agg_fn(name).over(preceding_blocks)
                for name, agg_fn in aggregates.items()
            }
        )
    return prefixes.filter(col(count_col) > 0).select(
        *by,
        col(_BLOCK_NUMBER_COL).alias(_BLOCK_COL),
        *specs,
        lit(False).alias(_IS_ROW_COL),
    )
