"""Caching, checkpointing and join helpers that avoid recomputing expensive results."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import array, broadcast, count, explode

from ingestlens.session import get_shared_folder

# Tens of megabytes, assuming each row holds a few numbers or a path.
MAX_BROADCAST_ROWS = 250_000


def with_column_once(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Like `withColumn`, but avoid re-evaluating an expensive expression in downstream filters.

    Catalyst pushes a filter below a projection by inlining the projected expression, which would
    parse each record again for every condition. A generator blocks this predicate pushdown.
    """
    return rows.withColumn(name, expr).withColumn(name, explode(array(name)))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse across multiple writes, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared folder so the result survives executor loss."""
    context = rows.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


def materialize_and_observe(
    rows: DataFrame, aggregate: Column
) -> tuple[DataFrame, Any]:
    """Materialize `rows` and compute `aggregate` over them in the same pass."""
    observation = Observation()
    return (
        materialize(rows.observe(observation, aggregate.alias("value"))),
        observation.get["value"],
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join a large table to a narrow aggregate whose size Spark cannot estimate in advance.

    The lookup is counted first and broadcast if it is within `max_broadcast_rows`, which avoids
    shuffling `rows`. Otherwise both sides are shuffled and adaptive execution handles skewed keys.
    """
    lookup, row_count = materialize_and_observe(lookup, count("*"))
    return rows.join(
        broadcast_if_small(lookup, row_count, max_broadcast_rows), list(on), how
    )


def broadcast_if_small(
    lookup: DataFrame, row_count: int, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint to a narrow table if `row_count` is at most `max_rows`."""
    return broadcast(lookup) if row_count <= max_rows else lookup
