"""Test the side effects and idempotency of the jobs."""

import json
import math
import threading
import time
from dataclasses import replace
from itertools import islice

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds, when

from ingestlens.jobs import repairs
from ingestlens.sources.tables import read_table
from tests.compare import query_rows, collect_sorted


@pytest.fixture
def table(spark, awkward_capture):
    return lambda name: read_table(spark, awkward_capture, name)


def canonicalize_json(rows):
    return sorted(json.dumps(json.loads(text), sort_keys=True) for (text,) in rows)


def test_compaction_is_idempotent_for_plain_parquet_readers(spark, table, tmp_path):
    compacted = repairs.write_deduplicated(table("stored_users"), f"{tmp_path}/once")
    expected = collect_sorted(compacted)
    repairs.write_deduplicated(table("stored_users"), f"{tmp_path}/once")
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/once")) == expected
    recompacted = repairs.write_deduplicated(compacted, f"{tmp_path}/twice")
    assert collect_sorted(recompacted) == collect_sorted(
        compacted.withColumn("copies", lit(1))
    )


def test_compaction_refuses_to_overwrite_input_or_other_table(spark, table, tmp_path):
    table("stored_users").write.parquet(f"{tmp_path}/store")
    documents = spark.read.parquet(f"{tmp_path}/store")
    repairs.write_deduplicated(documents.filter("doc_id > 0"), f"{tmp_path}/other")
    for target in ("store", "other"):
        with pytest.raises(FileExistsError):
            repairs.write_deduplicated(documents, f"{tmp_path}/{target}")
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/store")) == collect_sorted(
        table("stored_users")
    )


def test_archive_splits_skewed_batch_and_partitions_by_date(spark, tmp_path):
    seconds = when(col("id") < 6000, 0).otherwise(col("id") * 30)
    documents = spark.range(9000).withColumn("created_at", timestamp_seconds(seconds))
    archived = repairs.archive(documents, str(tmp_path))
    assert collect_sorted(archived.drop("stored_on")) == collect_sorted(documents)
    files = archived.groupBy("stored_on", "_metadata.file_path").count().collect()
    assert all(
        f"/stored_on={day}/" in path and row_count < 3000
        for day, path, row_count in files
    )


def test_merge_is_idempotent_and_keeps_unidentified_messages(
    spark, awkward_capture, table, tmp_path
):
    def merge():
        return repairs.merge_topic(
            table("user_messages"), table("stored_users"), str(tmp_path)
        )

    assert collect_sorted(merge()) == collect_sorted(merge())
    query = """SELECT partition_id, msg_offset, appended_at, value FROM sent_users
        WHERE email IS NULL OR password IS NULL"""
    unidentified = spark.read.parquet(f"{tmp_path}/unidentified").drop("entry")
    assert collect_sorted(unidentified) == query_rows(awkward_capture, query)
