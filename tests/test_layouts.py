"""Test that fast-path record parsing matches the strict parser. All records here are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import col, concat, lit, sort_array

from ingestlens.functions.wire import (
    REPORT_RECORD_SCHEMA,
    TRACED_USER_RECORD_SCHEMA,
    USER_RECORD_SCHEMA,
)
from ingestlens.operators.records import with_parsed_record
from ingestlens.sources.tables import read_table
from tests.captures import at, make_user, format_wire_time
from tests.compare import collect_sorted


def generate_mutations(record: dict, count: int) -> set[str]:
    """Return compact JSON for each prefix of the record's fields, plus single-edit mutations."""
    rng = random.Random(11)
    items = list(record.items())
    valid_texts = [
        json.dumps(dict(items[:n]), separators=(",", ":"))
        for n in range(len(items) + 1)
    ]
    mutations = set()
    while len(mutations) < count:
        text = rng.choice(valid_texts[-3:])
        position = rng.randrange(len(text) + 1)
        insertion = rng.choice(["", "9" * 9, "9" * 18, *'{}[]",:.\\ \n\t-+eE0123é'])
        mutations.add(text[:position] + insertion + text[position + rng.randrange(2) :])
    return {*valid_texts, *mutations}


SENT_RECORD = make_user(7, sent_at=format_wire_time(at(0.00012)))
SAMPLE_METRICS_REPORT = {
    "count": 12,
    "min_latency": -0.25,
    "max_latency": 50.7450651013031,
    "avg_latency": 0.5960221290588379,
    "throughput": 6,
    "batch_time": format_wire_time(at(2)),
    "batch_id": 0,
}


@pytest.mark.parametrize("wanted", [slice(None), slice(3, 1, -1), slice(5, 6)])
@pytest.mark.parametrize(
    ("layout", "record"),
    [
        (USER_RECORD_SCHEMA, SENT_RECORD),
        (TRACED_USER_RECORD_SCHEMA, SENT_RECORD),
        (REPORT_RECORD_SCHEMA, SAMPLE_METRICS_REPORT),
    ],
)
def test_fast_path_matches_strict_parser(spark, layout, record, wanted):
    field_names = list(layout.fields)[wanted]
    texts = spark.createDataFrame(
        [(text,) for text in generate_mutations(record, 4000)], "text string"
    )
    value = col("value")

    def decode(source):
        parsed_df = with_parsed_record(
            texts.withColumn("value", source), "value", layout, *field_names
        )
        field_kinds = sort_array(layout.field_kinds(value))
        return collect_sorted(
            parsed_df.select("text", "record", field_kinds, layout.is_usual(value))
        )

    fast_path_rows = decode(col("text"))
    strict_rows = decode(concat(lit(" "), "text"))
    assert [row[:3] for row in fast_path_rows] == [row[:3] for row in strict_rows]
    assert sum(row[3] for row in fast_path_rows) > 200
    assert not any(row[3] for row in strict_rows)


@pytest.mark.parametrize(
    ("table", "column", "layout"),
    [
        ("user_messages", "value", USER_RECORD_SCHEMA),
        ("shard_lines", "line", USER_RECORD_SCHEMA),
        ("metric_messages", "value", REPORT_RECORD_SCHEMA),
    ],
)
def test_most_captured_records_use_fast_path(
    spark, sample_capture, table, column, layout
):
    df = read_table(spark, sample_capture, table)
    assert df.filter(layout.is_usual(col(column))).count() > 0.8 * df.count()
