"""Readers for a corpus directory with the Parquet tables `documents`, `labels` and `benchmark`."""

from pyspark.sql import DataFrame, SparkSession

from ingestlens.session import prepare
from ingestlens.sources.files import Folder, escape_glob

_SMALL_TABLE_BYTES = 256 * 1024 * 1024
# Reading and tokenizing this much Parquet takes several times as long as starting a task.
_MIN_TASK_BYTES = 1024 * 1024

# Spark defaults to 64 MB Arrow batches, and the JVM and the worker each hold several copies.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 * 1024 * 1024


def prepare_text_session(spark: SparkSession) -> SparkSession:
    """Apply `prepare` to the session and lower the Arrow batch size unless it is already set."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return prepare(spark)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    path = f"{escape_glob(data_dir.rstrip('/'))}/{name}.parquet"
    return prepare_text_session(spark).read.parquet(path)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents, repartitioning a small table with too few files to use half the cores."""
    docs = read_corpus_table(spark, data_dir, "documents")
    size_bytes = Folder(spark, data_dir).size_of("documents.parquet")
    n_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // _MIN_TASK_BYTES
    )
    if size_bytes > _SMALL_TABLE_BYTES or len(docs.inputFiles()) >= n_partitions / 2:
        return docs
    return docs.repartition(n_partitions, "doc_id")
