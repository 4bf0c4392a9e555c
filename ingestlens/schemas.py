"""Schemas for the pipeline's records, and value domains for a valid user."""

USER_FIELDS = ("name", "age", "email", "password", "city", "sent_at")

GENERATED_USER_SCHEMA = (
    "name string, age int, email string, password string, city string"
)
SENT_USER_SCHEMA = f"{GENERATED_USER_SCHEMA}, sent_at timestamp"
DOCUMENT_SCHEMA = f"{SENT_USER_SCHEMA}, created_at timestamp"

MESSAGE_SCHEMA = (
    "partition_id bigint, msg_offset bigint, appended_at timestamp, value binary"
)
NOTICE_SCHEMA = (
    "notice_id bigint, arrived_at timestamp, record_count bigint, "
    f"samples array<struct<{SENT_USER_SCHEMA}>>"
)
ACKNOWLEDGEMENT_SCHEMA = (
    "request_id bigint, status int, message string, record_count bigint, error string"
)
OFFSET_SCHEMA = (
    "batch_id bigint, partition_id bigint, next_offset bigint, "
    "started_at timestamp, committed_at timestamp"
)

# Schemas of the raw input captured at each stage, keyed by table name.
TABLE_SCHEMAS = {
    "shard_files": (
        "file_id bigint, folder string, file_name string, modified_at timestamp, readable boolean"
    ),
    "shard_lines": "file_id bigint, line_no bigint, line string",
    "gateway_requests": (
        "request_id bigint, worker_id bigint, arrived_at timestamp, finished_at timestamp, "
        "content_length bigint, body string, broker_ok boolean"
    ),
    "user_messages": MESSAGE_SCHEMA,
    "consumer_offsets": OFFSET_SCHEMA,
    "stored_users": f"doc_id bigint, {DOCUMENT_SCHEMA}, batch_id bigint",
    "ingest_notices": NOTICE_SCHEMA,
    "metric_messages": "batch_id bigint, arrived_at timestamp, value binary",
    "dashboard_visits": "visit_id bigint, opened_at timestamp, closed_at timestamp",
}

# Value domains of a generated user.
NAME_PREFIX = "User_"
EMAIL_SUFFIX = "@example.com"
AGES = range(18, 100)
CITIES = ("Paris", "Nice", "Toulon", "Lyon")

# File names on a shard volume.
SHARD_PREFIX = "part-"
SUCCESS_MARKER = "_SUCCESS"
