"""Test user record decoding, encoding, metrics and formatting. All records here are synthetic."""

import json
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql.functions import lit

from ingestlens.functions import display, times
from ingestlens.operators.metrics import (
    encode_reports,
    compute_batch_metrics,
    decode_valid_reports,
)
from ingestlens.operators.records import (
    decode_messages,
    encode_messages,
    find_malformed_messages,
)
from ingestlens.schemas import SENT_USER_SCHEMA
from tests.captures import START, at
from tests.compare import sort_rows, collect_sorted

BASE_TIMESTAMP = datetime(2024, 1, 1, tzinfo=UTC)


def create_messages_df(spark, values):
    encoded = (value.encode() if isinstance(value, str) else value for value in values)
    return spark.createDataFrame(list(enumerate(encoded)), "n int, value binary")


def test_sent_at_accepts_only_iso_strings_or_epoch_seconds(spark):
    cases = {
        "2024-01-01 00:00:00": BASE_TIMESTAMP,
        "2024-01-01 00:00:00.000120": BASE_TIMESTAMP.replace(microsecond=120),
        "2024-01-01T00:00:00.1234567Z": BASE_TIMESTAMP.replace(microsecond=123456),
        "2024-01-01T01:00:00+01:00": BASE_TIMESTAMP,
        "2023-12-31T18:30:00-0530": BASE_TIMESTAMP,
        "2024-01-01T02:00+02": BASE_TIMESTAMP,
        "2024-01-01T00:00": BASE_TIMESTAMP,
        1704067200: BASE_TIMESTAMP,
        -1: datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC),
    }
    invalid = [
        "soon",
        "now",
        "2024",
        "2024-01-01",
        "01/01/2024 00:00",
        "2024-02-30 00:00:00",
    ]
    invalid += [
        " 2024-01-01 00:00:00",
        "2024-01-01 00:00:00\n",
        "2024-01-01 00:00:00 CET",
    ]
    invalid += ["1704067200", 1704067200.5, 2**62, True, None, ["2024-01-01 00:00:00"]]
    records = [json.dumps({"sent_at": value}) for value in (*cases, *invalid)]
    decoded = collect_sorted(
        decode_messages(create_messages_df(spark, records), "sent_at")
    )
    assert [sent_at for _, sent_at in decoded] == [
        *cases.values(),
        *[None] * len(invalid),
    ]


def test_invalid_field_is_null_without_affecting_other_fields(spark):
    record = '{"age":"41","name":7,"Email":"x","city":{"b":1.0,"a":[]},"password":"","extra":1}'
    assert collect_sorted(
        decode_messages(create_messages_df(spark, [record, "[{}]", None]))
    ) == [
        (0, "7", None, None, "", '{"b":1.0,"a":[]}', None),
        (1, *[None] * 6),
        (2, *[None] * 6),
    ]


def test_malformed_reason_is_first_validation_failure(spark):
    cases = {
        None: "empty",
        " \r\n": "empty",
        b"\xff": "not_object",
        "null": "not_object",
        '{"age":1} x': "not_object",
        '{"age":41.0,"sent_at":"soon"}': "bad_age",
        '{"age":41,"age":2147483648}': "bad_age",
        '{"age":null,"sent_at":""}': "bad_sent_at",
        '{"Age":"x","name":[],"sent_at":null}': None,
    }
    actual = collect_sorted(
        find_malformed_messages(create_messages_df(spark, cases)).select("n", "reason")
    )
    assert actual == [(n, reason) for n, reason in enumerate(cases.values()) if reason]


def test_encoding_is_compact_and_round_trips(spark):
    users = [
        (
            'a"\\/\b\x1f\x7fé🦊 ',
            -1,
            "",
            None,
            " ",
            BASE_TIMESTAMP.replace(microsecond=120),
        ),
        (
            None,
            None,
            None,
            None,
            None,
            datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC),
        ),
        (None,) * 6,
    ]
    encoded = encode_messages(spark.createDataFrame(users, SENT_USER_SCHEMA))
    assert [value for (value,) in collect_sorted(encoded)] == [
        '{"name":"a\\"\\\\/\\b\\u001F\x7fé🦊 ","age":-1,"email":"","city":" ",'
        '"sent_at":"2024-01-01 00:00:00.000120"}',
        '{"sent_at":"1969-12-31 23:59:59.999999"}',
        "{}",
    ]
    assert collect_sorted(decode_messages(encoded)) == sort_rows(users)


@pytest.mark.parametrize(
    ("latencies", "interval", "expected"),
    [
        ([0.5, 1.5, 4.0], timedelta(seconds=2), (3, 0.5, 4.0, 2.0, 1.5)),
        ([1.0, None, 3.0], timedelta(milliseconds=500), (3, 1.0, 3.0, 2.0, 6.0)),
        (
            [-1.876544, 1.876544],
            timedelta(minutes=1),
            (2, -1.876544, 1.876544, 0.0, 2 / 60),
        ),
        ([None], timedelta(seconds=2), (1, None, None, None, 0.5)),
    ],
)
def test_batch_metrics_round_trip_through_encoding(
    spark, latencies, interval, expected
):
    rows = [(None if latency is None else at(-latency), START) for latency in latencies]
    documents = spark.createDataFrame(rows, "sent_at timestamp, created_at timestamp")
    message = encode_reports(compute_batch_metrics(documents, interval=interval), 7)
    assert "null" not in message.first().value
    assert collect_sorted(decode_valid_reports(message, "batch_id", "batch_time")) == [
        (*expected, 7, START)
    ]


def test_interval_must_be_positive():
    with pytest.raises(ValueError, match="positive"):
        times.duration_to_micros(timedelta(0))


def test_time_functions_use_utc_and_handle_pre_epoch_timestamps(spark):
    epoch = datetime(1970, 1, 1, tzinfo=UTC)
    two_seconds = timedelta(seconds=2)
    timestamps = spark.createDataFrame(
        [(epoch - times.MICROSECOND,), (epoch,)], "at timestamp"
    )
    result = timestamps.select(
        times.wire_timestamp("at"),
        times.utc_date("at"),
        times.window_start("at", two_seconds),
        times.next_trigger("at", two_seconds),
        times.epoch_seconds("at"),
    )
    assert collect_sorted(result) == [
        (
            "1969-12-31 23:59:59.999999",
            date(1969, 12, 31),
            epoch - two_seconds,
            epoch,
            -1e-6,
        ),
        (
            "1970-01-01 00:00:00.000000",
            date(1970, 1, 1),
            epoch,
            epoch + two_seconds,
            0.0,
        ),
    ]


def test_formatting_rounds_half_away_from_zero_and_avoids_negative_zero(spark):
    cases = [
        (None, None, None),
        (-2.5, "-3", "-2.500"),
        (-0.0004, "0", "0.000"),
        (-0.0, "0", "0.000"),
        (0.0625, "0", "0.063"),
        (1.0005, "1", "1.001"),
        (12_500.5, "12,501", "12500.500"),
    ]
    values = spark.createDataFrame([case[:1] for case in cases], "value double")
    formatted = values.select(
        "value",
        display.format_whole_number("value"),
        display.format_three_decimals("value"),
    )
    assert collect_sorted(formatted) == cases


def test_feed_line_renders_nulls_and_uppercases_unicode(spark):
    samples = spark.createDataFrame(
        [("100%s", 41, "Straße é"), (None, None, None)],
        "name string, age int, city string",
    )
    line = display.format_feed_line(
        lit(at(9.75)), samples.name, samples.age, samples.city
    )
    assert collect_sorted(samples.select(line)) == [
        ("[23:58:09] NULL null (null yo) ingested.",),
        ("[23:58:09] STRASSE É 100%s (41 yo) ingested.",),
    ]
