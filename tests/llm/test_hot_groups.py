"""Data skew tests: a hot text, line or site (a third of rows) must not skew tasks or drop rows."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    md5,
    spark_partition_id,
    when,
)

from ingestlens.llm.boilerplate import remove_boilerplate
from ingestlens.llm.decontamination import find_contamination
from ingestlens.llm.sharding import assign_shards, assign_slots
from ingestlens.llm.simhash import find_near_duplicates
from ingestlens.operators.reuse import materialize
from ingestlens.session import prepare
from tests.llm.corpus import generate_prose

NUM_ROWS = 30_000
HOT_TEXT = generate_prose(random.Random(1), 12)


def contaminated(docs):
    benchmark = docs.sparkSession.createDataFrame(
        [(1, HOT_TEXT)], "item_id long, text string"
    )
    return find_contamination(docs, benchmark)


def slotted(docs):
    slotted_docs = assign_slots(assign_shards(docs, 2, key="text"), key="text")
    assert slotted_docs.select("shard", "slot").distinct().count() == NUM_ROWS
    return slotted_docs


@pytest.fixture
def docs(spark, monkeypatch):
    """Build skewed documents in a session with broadcasts disabled and 4 KB AQE size thresholds."""
    monkeypatch.setattr(F, "broadcast", lambda df: df)
    session = prepare(spark.newSession())
    session.conf.set("spark.sql.shuffle.partitions", 24)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k"
    )
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 2)
    row_id = col("id")
    return session.range(NUM_ROWS, numPartitions=8).select(
        row_id.alias("doc_id"),
        when(row_id % 3 == 0, HOT_TEXT)
        .otherwise(md5(row_id.cast("string")))
        .alias("text"),
        when(row_id % 3 == 1, 0).otherwise(row_id % 50).cast("string").alias("source"),
    )


@pytest.mark.parametrize(
    "operator, is_hot",
    [
        (remove_boilerplate, "text = ''"),
        (find_near_duplicates, "component_id = 0"),
        (contaminated, "n_hit = 12"),
        (slotted, f"text = '{HOT_TEXT}'"),
    ],
    ids=["lines", "copies", "benchmark", "slots"],
)
def test_hot_key_causes_no_row_loss_or_partition_skew(docs, operator, is_hot):
    by_partition = materialize(operator(docs)).groupBy(spark_partition_id())
    _, row_counts, hot_counts = zip(
        *by_partition.agg(count("*"), count_if(expr(is_hot))).collect()
    )
    assert (sum(row_counts), sum(hot_counts)) == (NUM_ROWS, NUM_ROWS // 3)
    assert max(row_counts) < NUM_ROWS / 5
