"""Small helpers for composing Column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    substring,
    transform,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once however often `func` references it."""
    return transform(array(value), func)[0]


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Floor-divide using integer arithmetic, avoiding the precision loss of double division."""
    value = as_column(value)
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def or_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def byte_size(value: ColumnOrName) -> Column:
    """Return the size in bytes of a binary value or UTF-8 string, or 0 for null."""
    return or_zero(octet_length(value)).cast("bigint")


def without_last_byte(value: Column) -> Column:
    """Drop the trailing ASCII character from a string or binary value and return a string.

    Slicing as binary avoids the cost of counting UTF-8 characters.
    """
    return substring(value.cast("binary"), 1, octet_length(value) - 1).cast("string")


def sketch_merge_salt(num_buckets: int = 1024) -> Column:
    """Return a salt key for merging sketches in two stages, so no single task merges them all."""
    return (spark_partition_id() % num_buckets).alias("lane")
