"""Delivery of envelopes to an external service."""

import json
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from http import HTTPStatus
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ingestlens import defaults
from ingestlens.session import prepare
from ingestlens.sources.outputs import AppendOnlyLog

# Sends one envelope, given as a mapping of its columns, and returns the HTTP status or raises.
Transport = Callable[[Mapping[str, Any]], int]

RESPONSE_SCHEMA = "sent_bytes bigint, status int, error string"


def deliver(
    envelopes: DataFrame,
    transport: Transport,
    outcomes_path: str,
    concurrency: int = defaults.CONCURRENCY,
) -> DataFrame:
    """Post every envelope (request_id, body) unchanged and return the full outcome log.

    Rerunning with the same log skips accepted envelopes and retries the rest.
    Evaluating the returned DataFrame does not send any requests.
    """
    spark = envelopes.sparkSession
    id_type = dict(envelopes.dtypes)["request_id"]
    log = AppendOnlyLog(outcomes_path, f"request_id {id_type}, {RESPONSE_SCHEMA}")
    pending = envelopes.where(col("body").isNotNull())
    if log.appends(spark):
        accepted = log.read(spark).where(col("status") == HTTPStatus.OK.value)
        pending = pending.join(accepted, "request_id", "left_anti")
    log.append(post_envelopes(pending, transport, log.schema, concurrency))
    return log.read(spark)


def post_envelopes(
    envelopes: DataFrame,
    transport: Transport,
    output_schema: str,
    concurrency: int = defaults.CONCURRENCY,
    before_send: Callable[[dict], dict] = dict,
) -> DataFrame:
    """Send each envelope through `transport`, applying `before_send` immediately beforehand.

    `output_schema` may contain any envelope columns plus those of `RESPONSE_SCHEMA`. The result
    must be written exactly once. Each task has at most `concurrency` requests in flight and records
    failures without retrying. Spark still reruns tasks after an executor is lost, so a service that
    cannot tolerate duplicates should deduplicate on request_id.
    """
    prepare(envelopes.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(output_schema))

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(concurrency) as pool:
            for batch in batches:
                outcomes = pool.map(
                    lambda row: _send(transport, before_send(row)), batch.to_pylist()
                )
                yield pa.RecordBatch.from_pylist(list(outcomes), arrow_schema)

    return envelopes.mapInArrow(send_partition, output_schema)


@dataclass(frozen=True)
class HttpTransport:
    """Posts each body as JSON to `url`, with its request_id in the `Idempotency-Key` header."""

    url: str
    timeout_seconds: float = 120

    def __call__(self, envelope: Mapping[str, Any]) -> int:
        headers = {
            "Content-Type": "application/json",
            "Idempotency-Key": str(envelope["request_id"]),
        }
        request = urllib.request.Request(self.url, envelope["body"].encode(), headers)
        try:
            with urllib.request.urlopen(
                request, timeout=self.timeout_seconds
            ) as response:
                return response.status
        except urllib.error.HTTPError as exc:
            exc.close()
            return exc.code


def recorded_gateway(envelope: Mapping[str, Any]) -> int:
    """Simulate the response to a captured request from its body and `broker_ok`, for dry runs."""
    if envelope["broker_ok"] is None:
        raise ConnectionError("connection lost")
    if not envelope["broker_ok"]:
        return HTTPStatus.INTERNAL_SERVER_ERROR
    return HTTPStatus.OK if _is_json_array(envelope["body"]) else HTTPStatus.BAD_REQUEST


def unreliable_service(envelope: Mapping[str, Any]) -> int:
    """Simulate a service that fails about two in nine requests, for dry runs on captured shards."""
    seed = envelope["file_id"] + envelope["chunk_no"]
    if seed % 8 == 0:
        return HTTPStatus.INTERNAL_SERVER_ERROR
    if seed % 9 == 0:
        raise ConnectionError("connection lost")
    return HTTPStatus.OK


def _send(transport: Transport, envelope: Mapping[str, Any]) -> dict[str, Any]:
    outcome = {**envelope, "body": None, "sent_bytes": len(envelope["body"].encode())}
    try:
        status = int(transport(envelope))
    except Exception as exc:
        return {**outcome, "status": None, "error": f"Request failed: {exc}"}
    error = None if status == HTTPStatus.OK else f"HTTP Error: {status}"
    return {**outcome, "status": status, "error": error}


def _is_json_array(text: str) -> bool:
    try:
        # int() rejects NaN and Infinity, which Python would otherwise accept as valid JSON.
        return isinstance(json.loads(text, parse_constant=int), list)
    except ValueError:
        return False
