"""Plans for gateway ingestion and traffic reporting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, get

from ingestlens.analytics import regressions, traffic
from ingestlens.functions.strict_json import json_type_of_text
from ingestlens.functions.wire import TRACED_USER_RECORD_SCHEMA
from ingestlens.jobs.drills import run_outage_drill
from ingestlens.jobs.gateway import Gateway
from ingestlens.jobs.repairs import retry_failed
from ingestlens.operators.gateway import (
    ingest_notices,
    parse_requests,
    summarize_requests,
    explode_records,
)
from ingestlens.operators.records import with_parsed_record
from ingestlens.session import new_work_folder
from ingestlens.sources.tables import read_table, stream_table
from ingestlens.sources.topics import FileTopic
from ingestlens.streaming.traffic import WorkerSessions


def gateway_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and acknowledge all requests, publishing records and notices for accepted ones.

    A request is rejected as a whole: with 413 if it exceeds 50 MB, 400 if it is not a JSON array,
    and 500 if the broker fails. Otherwise each element becomes a topic message and the dashboard
    receives a notice. Returns the response to each request.
    """
    folder = new_work_folder(spark, "gateway")
    gateway = Gateway(FileTopic(f"{folder}/records"), folder)
    gateway.ingest(_read_requests(spark, data_dir))
    return gateway.acknowledgements.read(spark)


def gateway_outage_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a topic outage for a third of the run and verify that the gateway recovers.

    The gateway detects the outage only through failed writes. It must respond with 500 during the
    outage and resume publishing afterwards. Returns one row per request with its response and its
    notice's record count. The run fails unless the topic contains exactly those records.
    """
    folder = new_work_folder(spark, "outage")
    return run_outage_drill(
        _read_requests(spark, data_dir), FileTopic(f"{folder}/records"), folder
    )


def publish_request_records(
    spark: SparkSession, data_dir: str, num_partitions: int | None = None
) -> DataFrame:
    """Publish one message per record of the accepted requests, and return a row per message.

    The gateway does not validate individual records, so elements of any JSON type are published
    unchanged. Each row has the request ID, the position in the request, the `json_kind`, the email
    if present, and the message's JSON text.
    """
    folder = new_work_folder(spark, "records")
    topic = FileTopic(folder, num_partitions, headers="request_id bigint, pos int")
    topic.publish(explode_records(parse_requests(_read_requests(spark, data_dir))))
    json_text = col("value").cast("string")
    return with_parsed_record(
        topic.read(spark), "value", TRACED_USER_RECORD_SCHEMA, "email"
    ).select(
        "request_id",
        "pos",
        json_type_of_text(json_text).alias("json_kind"),
        "record.email",
        json_text.alias("value"),
    )


def retry_failed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry the envelopes lost to broker failures, and return their responses.

    Workers never retry, so these records would otherwise stay missing. Each envelope is published
    once under its first request_id, and is skipped if another attempt already succeeded.
    """
    folder = new_work_folder(spark, "retries")
    gateway = Gateway(FileTopic(f"{folder}/records"), folder)
    retry_failed(_read_requests(spark, data_dir), gateway)
    return gateway.acknowledgements.read(spark).select(
        "request_id", "status", "record_count"
    )


def request_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard notice for each published request: its record count and last record.

    Sending one sample instead of all records keeps the dashboard's load low. The sample's name, age
    and city are null when missing, and an empty request has a `sample_count` of 0.
    """
    sample = get("samples", 0)
    return ingest_notices(
        summarize_requests(parse_requests(_read_requests(spark, data_dir)))
    ).select(
        col("notice_id").alias("request_id"),
        "arrived_at",
        "record_count",
        array_size("samples").alias("sample_count"),
        *(sample[field].alias(f"sample_{field}") for field in ("name", "age", "city")),
    )


def gateway_traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize responses, record counts and response time per worker and hour.

    Shows which workers send malformed or oversized requests, and the impact of broker failures.
    Each row has request counts by response status, and counts of published and lost records.
    """
    return traffic.summarize_hourly_traffic(_read_requests(spark, data_dir))


def broker_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failed publishes into outages.

    Consecutive failures within ten seconds of each other form one outage, regardless of worker.
    Returns one row per outage with its start, end, and affected requests, workers and records.
    """
    return traffic.find_outages(read_table(spark, data_dir, "gateway_requests"))


def resent_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate envelopes received by the gateway.

    Records have no key, so an accepted duplicate body is stored twice. Returns one row per resend
    with its attempt number, the first attempt's request_id and the seconds since that attempt.
    """
    return traffic.find_duplicate_envelopes(_read_requests(spark, data_dir))


def worker_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each worker's peak concurrency against the in-flight request limit.

    Returns one row per worker with its maximum concurrent requests, when that peak was first
    reached, and the total seconds spent above the limit of ten.
    """
    return traffic.compute_peak_concurrency(
        read_table(spark, data_dir, "gateway_requests")
    )


def worker_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each worker's clock skew or time zone error.

    Workers set sent_at from their own clocks, so skew biases every latency. Each row has a worker's
    record count, the number timestamped after arrival, the median of sent_at minus arrival time in
    seconds, and the time zone offset nearest to that median.
    """
    return traffic.estimate_clock_skew(_read_requests(spark, data_dir))


def request_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each worker's fixed and per-record request cost.

    Fits a linear regression of duration in milliseconds on envelope size over the worker's
    published requests. A high `fixed_ms` relative to `per_record_ms` favours larger envelopes.
    `predicted_ms` is the predicted duration at the default size.
    """
    return regressions.estimate_request_costs(_read_requests(spark, data_dir))


def worker_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the request stream by worker.

    A session ends after 65 seconds of inactivity, when the gateway would close the connection.
    Returns one row per session with its start, end, requests, bytes and broker failures.
    """
    sessions = WorkerSessions(new_work_folder(spark, "sessions"))
    sessions.start(stream_table(spark, data_dir, "gateway_requests")).awaitTermination()
    return sessions.read(spark)


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the gateway requests for plans that parse every request body."""
    return read_table(spark, data_dir, "gateway_requests", spread=True)
