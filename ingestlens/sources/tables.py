"""Readers for captured tables, each stored as a `<name>.parquet` file or folder in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from ingestlens.schemas import TABLE_SCHEMAS
from ingestlens.session import prepare
from ingestlens.sources.files import Folder, escape_glob, stream_parquet

_SMALL_TABLE_BYTES = 1024**3
# Spark's minimum input split size, regardless of how expensive the rows are to process.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024
# Decoding this many bytes takes about as long as starting a task.
_MIN_TASK_BYTES = 256 * 1024


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a table with its declared schema.

    Set `spread` before parsing JSON: a table with too few row groups to keep half the cores busy
    is then repartitioned across all cores. Tables over a gigabyte are never repartitioned.
    """
    df = (
        prepare(spark)
        .read.schema(TABLE_SCHEMAS[name])
        .parquet(table_glob(data_dir, name))
    )
    df = select_declared_columns(df, name)
    return _repartition_for_parsing(df, data_dir, name) if spread else df


def stream_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a table as a file stream, including files added later."""
    if not Folder(spark, data_dir).has(f"{name}.parquet"):
        raise FileNotFoundError(f"there is no table {name} in {data_dir}")
    # A stream that reads from a glob needs basePath for partition discovery.
    folder = Folder(spark, f"{data_dir}/{name}.parquet")
    options = {"basePath": folder.path} if folder.names("*=*") else {}
    df = stream_parquet(
        prepare(spark), table_glob(data_dir, name), TABLE_SCHEMAS[name], **options
    )
    df = select_declared_columns(df, name)
    return _repartition_for_parsing(df, data_dir, name) if spread else df


def select_declared_columns(df: DataFrame, name: str) -> DataFrame:
    """Select the columns of table `name` in schema order."""
    return df.select(*StructType.fromDDL(TABLE_SCHEMAS[name]).names)


def table_glob(data_dir: str, name: str) -> str:
    """Return a table's path as a glob, the only form in which a stream accepts a single file."""
    return f"{escape_glob(data_dir.rstrip('/'))}/{{{name}.parquet}}"


def _repartition_for_parsing(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    table_bytes = Folder(spark, data_dir).size_of(f"{name}.parquet")
    num_partitions = min(cores, table_bytes // _MIN_TASK_BYTES)
    if num_partitions < 2 or table_bytes > _SMALL_TABLE_BYTES:
        return df
    files = Folder(spark, f"{data_dir}/{name}.parquet").names("[!_.]*")
    splits = max(len(files), table_bytes / _MIN_SPLIT_BYTES)
    if (
        splits > cores / 2
        and _count_nonempty_tasks(read_table(spark, data_dir, name)) > cores / 2
    ):
        return df
    # The leading columns of every table uniquely identify its rows.
    return df.repartition(num_partitions, *df.columns[:2])


def _count_nonempty_tasks(df: DataFrame) -> int:
    """Count the scan tasks that are assigned a row group, without reading any columns."""
    return df.select(spark_partition_id()).distinct().count()
