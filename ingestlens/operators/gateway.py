"""Gateway transformations from posted envelopes to responses, topic messages and ingest notices.

`requests` has the columns request_id, arrived_at, content_length, body and broker_ok. broker_ok
indicates whether the broker was accepting writes when the request arrived.
"""

from http import HTTPStatus

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_or,
    coalesce,
    col,
    greatest,
    lit,
    map_from_arrays,
    octet_length,
    posexplode,
    sha2,
    struct,
    try_element_at,
    unhex,
    when,
)

from ingestlens import defaults
from ingestlens.functions.strict_json import array_elements, array_length
from ingestlens.operators.records import decode_messages
from ingestlens.operators.reuse import with_column_once
from ingestlens.schemas import USER_FIELDS

ACCEPTED = HTTPStatus.OK.value
NOT_ARRAY = HTTPStatus.BAD_REQUEST.value
TOO_LARGE = HTTPStatus.REQUEST_ENTITY_TOO_LARGE.value
FAILED = HTTPStatus.INTERNAL_SERVER_ERROR.value

# Response message returned to clients for each status.
_RESPONSE_MESSAGES = {
    ACCEPTED: "Batch OK",
    NOT_ARRAY: "Data must be an array.",
    TOO_LARGE: "request entity too large",
    FAILED: "Kafka error",
}


def validate_requests(
    requests: DataFrame, max_bytes: int | None = defaults.MAX_BODY_BYTES
) -> DataFrame:
    """Add `status` and `record_count`, the body's element count (null if not a JSON array).

    Each request is validated as a whole: first its size (unless `max_bytes` is None), then its
    structure, then broker availability. Individual elements are not validated.
    """
    with_counts = with_column_once(requests, "record_count", array_length("body"))
    return with_counts.withColumn("status", _response_status(max_bytes))


def parse_requests(
    requests: DataFrame, max_bytes: int | None = defaults.MAX_BODY_BYTES
) -> DataFrame:
    """Like `validate_requests`, but replace `body` with `records`, an array of JSON strings."""
    return (
        with_column_once(requests, "records", array_elements("body"))
        .withColumn("record_count", array_size("records").cast("bigint"))
        .withColumn("status", _response_status(max_bytes))
        .drop("body")
    )


def is_accepted() -> Column:
    """Return whether a validated request's records were published."""
    return col("status") == ACCEPTED


def broker_failed() -> Column:
    """Return whether the broker rejected writes or was unresponsive when a request arrived."""
    return ~coalesce("broker_ok", lit(False))


def mark_publish_failed(validated_requests: DataFrame) -> DataFrame:
    """Set the status of accepted requests to `FAILED` after a publish failure."""
    return validated_requests.withColumn(
        "status", when(is_accepted(), FAILED).otherwise(col("status"))
    )


def body_digest() -> Column:
    """Return the body's SHA-256 digest, used to compare bodies without shuffling them."""
    return unhex(sha2("body", 256)).alias("digest")


def find_unpublished_requests(requests: DataFrame, max_bytes: int | None) -> DataFrame:
    """Return the first attempt for each envelope never delivered because of broker failures."""
    first_failures = (
        validate_requests(requests, max_bytes)
        .filter(col("status").isin(ACCEPTED, FAILED) & (col("record_count") > 0))
        .groupBy(body_digest())
        .agg(
            F.min(struct("arrived_at", "request_id")).alias("first"),
            bool_or(is_accepted()).alias("delivered"),
        )
        .filter(~col("delivered"))
        .select("first.request_id")
    )
    return requests.filter(broker_failed()).join(
        first_failures, "request_id", "left_semi"
    )


def build_acknowledgements(validated_requests: DataFrame) -> DataFrame:
    """Build each request's response: a message and record count if accepted, else an error."""
    messages_by_status = map_from_arrays(
        lit(list(_RESPONSE_MESSAGES)), lit(list(_RESPONSE_MESSAGES.values()))
    )
    message = messages_by_status[col("status")]
    return validated_requests.select(
        "request_id",
        "status",
        when(is_accepted(), message).alias("message"),
        when(is_accepted(), col("record_count")).alias("record_count"),
        when(~is_accepted(), message).alias("error"),
    )


def explode_records(parsed_requests: DataFrame) -> DataFrame:
    """Explode accepted requests into one message (request_id, pos, value) per record."""
    return parsed_requests.filter(is_accepted()).select(
        "request_id", posexplode("records").alias("pos", "value")
    )


def summarize_requests(parsed_requests: DataFrame) -> DataFrame:
    """Return each request's status, record count and `last_record`."""
    last_record = try_element_at("records", lit(-1)).alias("last_record")
    return parsed_requests.select(
        "request_id", "arrived_at", "status", "record_count", last_record
    )


def ingest_notices(summaries: DataFrame) -> DataFrame:
    """Build one notice per accepted request with its record count, sampling only the last record."""
    accepted = summaries.filter(is_accepted()).withColumnRenamed("last_record", "value")
    sample = array(struct(*USER_FIELDS))
    return decode_messages(accepted).select(
        col("request_id").alias("notice_id"),
        "arrived_at",
        "record_count",
        when(col("record_count") > 0, sample).otherwise(array()).alias("samples"),
    )


def _response_status(max_bytes: int | None) -> Column:
    body_bytes = greatest("content_length", octet_length("body"))
    is_too_large = lit(False) if max_bytes is None else body_bytes > max_bytes
    return (
        when(is_too_large, TOO_LARGE)
        .when(col("record_count").isNull(), NOT_ARRAY)
        .when(broker_failed(), FAILED)
        .otherwise(ACCEPTED)
    )
