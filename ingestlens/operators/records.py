"""Consumer transformations from topic messages to typed, timestamped user documents."""

from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_timestamp, when

from ingestlens.functions.columns import byte_size
from ingestlens.functions.layouts import RecordSchema
from ingestlens.functions.strict_json import (
    decode_text,
    has_value,
    is_blank,
    parse_object,
)
from ingestlens.functions.times import MICROS_PER_SECOND, micros_between
from ingestlens.functions.wire import USER_RECORD_SCHEMA, encode_json
from ingestlens.operators.reuse import with_column_once
from ingestlens.schemas import USER_FIELDS


def with_parsed_record(
    rows: DataFrame, source: str, layout: RecordSchema, *names: str
) -> DataFrame:
    """Parse the named fields from `source` into a `record` struct, null if not a JSON object."""
    members, record = _build_decoder(
        rows.sparkSession.sparkContext, source, layout, names
    )
    return with_column_once(rows.withColumn("record", members), "record", record)


def decode_messages(
    messages: DataFrame, *names: str, layout: RecordSchema = USER_RECORD_SCHEMA
) -> DataFrame:
    """Replace `value` with the named fields (all by default). Malformed messages yield nulls."""
    passthrough_cols = [name for name in messages.columns if name != "value"]
    decoded = with_parsed_record(messages, "value", layout, *(names or layout.fields))
    return decoded.select(*passthrough_cols, "record.*")


def encode_messages(documents: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Encode the six user fields as `value`, keeping `passthrough_cols`. Inverts `decode_messages`."""
    return documents.select(*passthrough_cols, encode_json(*USER_FIELDS).alias("value"))


def with_created_at(records: DataFrame, timestamp: Column | None = None) -> DataFrame:
    """Add `created_at`, defaulting to the start time of the query or streaming micro-batch."""
    return records.withColumn(
        "created_at", current_timestamp() if timestamp is None else timestamp
    )


def latency_micros() -> Column:
    """Return send-to-consume latency. Null without `sent_at`; clock skew can make it negative."""
    return micros_between("sent_at", "created_at")


def with_latency(documents: DataFrame) -> DataFrame:
    """Add `latency_seconds`."""
    return documents.withColumn("latency_seconds", latency_micros() / MICROS_PER_SECOND)


def select_stored_columns(documents: DataFrame) -> DataFrame:
    """Select the user fields and `created_at` for storage, dropping latency and topic metadata."""
    return documents.select(*USER_FIELDS, "created_at")


def find_malformed_messages(messages: DataFrame) -> DataFrame:
    """Return messages that fail to decode fully, with `value_bytes` and the first `reason`.

    The reasons are empty, not_object, bad_age and bad_sent_at. Missing, null and unknown fields
    are not errors.
    """
    record = col("record")
    raw_fields = col("given")
    candidates = with_parsed_record(
        messages, "value", USER_RECORD_SCHEMA, "age", "sent_at"
    ).filter(record["age"].isNull() | record["sent_at"].isNull())
    text = decode_text("value")
    reason = (
        when(col("value").isNull() | is_blank(text), "empty")
        .when(record.isNull(), "not_object")
        .when(has_value(raw_fields["age"]) & record["age"].isNull(), "bad_age")
        .when(
            has_value(raw_fields["sent_at"]) & record["sent_at"].isNull(), "bad_sent_at"
        )
    )
    return (
        with_column_once(
            candidates, "given", parse_object(text, "age variant", "sent_at variant")
        )
        .select(
            *messages.columns,
            reason.alias("reason"),
            byte_size("value").alias("value_bytes")
        )
        .filter(col("reason").isNotNull())
    )


@lru_cache
def _build_decoder(
    context: SparkContext, source: str, layout: RecordSchema, names: tuple[str, ...]
) -> tuple[Column, Column]:
    """Build the decoder expressions, cached per context because they take thousands of JVM calls."""
    value = col(source)
    return layout.members(value, names), layout.record(value, col("record"), names)
