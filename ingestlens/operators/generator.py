"""Synthetic user data for load testing the pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ingestlens import defaults
from ingestlens.functions.synthetic import (
    random_token,
    uniform_choice,
    uniform_int,
    user_email,
    user_name,
)
from ingestlens.schemas import AGES, CITIES


def generate_users(
    spark: SparkSession,
    num_rows: int = defaults.ROWS,
    num_shards: int = defaults.SHARDS,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Generate one user per id in [0, `num_rows`), in `num_shards` even range partitions.

    The output is deterministic for a given seed, regardless of the number of shards.
    """
    if num_rows < 0 or num_shards < 1:
        raise ValueError(f"cannot generate {num_rows} rows in {num_shards} shards")
    row_id = col("id")
    return spark.range(num_rows, numPartitions=num_shards).select(
        user_name(row_id).alias("name"),
        uniform_int(row_id, AGES, seed, "age").alias("age"),
        user_email(user_name(row_id)).alias("email"),
        random_token(row_id, seed).alias("password"),
        uniform_choice(row_id, CITIES, seed, "city").alias("city"),
    )
