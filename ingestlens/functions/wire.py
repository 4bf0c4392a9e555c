"""JSON wire formats for the two message types: user records and metrics reports."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, struct, to_json

from ingestlens.functions.columns import ColumnOrName, as_column
from ingestlens.functions.layouts import (
    BIGINT,
    INT,
    NUMBER,
    STRING,
    TEXT,
    TIME,
    RecordSchema,
)
from ingestlens.functions.strict_json import decode_text, parse_object, with_member

USER_RECORD_SCHEMA = RecordSchema(
    {
        "name": TEXT,
        "age": INT,
        "email": TEXT,
        "password": TEXT,
        "city": TEXT,
        "sent_at": TIME,
    }
)

# Record tracing only accepts an email or password that is a JSON string.
TRACED_USER_RECORD_SCHEMA = RecordSchema(
    {**USER_RECORD_SCHEMA.fields, "email": STRING, "password": STRING}
)

REPORT_RECORD_SCHEMA = RecordSchema(
    {
        "count": BIGINT,
        "min_latency": NUMBER,
        "max_latency": NUMBER,
        "avg_latency": NUMBER,
        "throughput": NUMBER,
        "batch_time": TIME,
        "batch_id": BIGINT,
        "oldest_at": TIME,
        "newest_at": TIME,
    }
)


def is_record(value: ColumnOrName) -> Column:
    """Return whether text or bytes are exactly one JSON object of any schema; null if null."""
    return (
        USER_RECORD_SCHEMA.is_usual(as_column(value))
        | parse_object(decode_text(value)).isNotNull()
    )


def set_sent_at(text: ColumnOrName, sent_at: ColumnOrName) -> Column:
    """Set a JSON record's `sent_at` to a `wire_timestamp` string, preserving all other fields."""
    return with_member(text, "sent_at", concat(lit('"'), sent_at, lit('"')))


def encode_json(*columns: ColumnOrName) -> Column:
    """Serialize columns as a compact JSON object with UTC timestamps, omitting null fields."""
    options = {
        "ignoreNullFields": "true",
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    }
    return to_json(struct(*columns), options)
