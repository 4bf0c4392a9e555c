"""DataFrame helpers shared by the operators."""

import itertools
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ingestlens.operators.reuse import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    materialize_and_observe,
    with_column_once,
)
from ingestlens.session import new_work_folder


def unused_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for n in itertools.count()
        if (name := f"{prefix}_{n}") not in existing_names
    )


def with_struct_fields(df: DataFrame, struct: Column, once: bool = False) -> DataFrame:
    """Append a struct's fields as columns, replacing existing columns with the same names.

    With `once`, a downstream filter or join on a field does not make Spark recompute the struct.
    """
    temp_col = unused_column_name(df, "result")
    df = (
        with_column_once(df, temp_col, struct)
        if once
        else df.withColumn(temp_col, struct)
    )
    return (
        df.drop(*df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize a large DataFrame as Parquet in the shared folder (smaller than a checkpoint)."""
    spark = df.sparkSession
    folder = new_work_folder(spark, label)
    df.write.parquet(folder, compression="zstd")
    return spark.read.schema(df.schema).parquet(folder)


def materialize_and_aggregate(
    df: DataFrame, label: str, aggregate: Column
) -> tuple[DataFrame, Any]:
    """Materialize `df` with `store` and compute `aggregate` in the same pass."""
    observation = Observation()
    return (
        store(df.observe(observation, aggregate.alias("value")), label),
        observation.get["value"],
    )


def materialize_lookup(df: DataFrame, element_count: Column) -> DataFrame:
    """Materialize a lookup table of arrays, and broadcast it if the total `element_count` is small.

    Otherwise the join shuffles, and adaptive query execution splits skewed partitions.
    """
    df, size = materialize_and_observe(df, F.sum(element_count + 1))
    return broadcast_if_small(df, size or 0, 4 * MAX_BROADCAST_ROWS)
