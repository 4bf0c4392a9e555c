"""Deduplication, reconciliation and versioning for a document store with no natural key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from ingestlens.functions.wire import TRACED_USER_RECORD_SCHEMA
from ingestlens.operators.records import with_parsed_record
from ingestlens.schemas import USER_FIELDS

# Names and emails repeat across runs, so the password is needed to identify a record uniquely.
IDENTITY_COLUMNS = ("password", "email")


def has_identity() -> Column:
    """Check that both identity columns are non-null, so the record can be matched in the store."""
    return col("password").isNotNull() & col("email").isNotNull()


def extract_line_identities(lines: DataFrame) -> DataFrame:
    """Keep lines that are JSON objects, extracting email and password where they are strings."""
    parsed_df = with_parsed_record(
        lines, "line", TRACED_USER_RECORD_SCHEMA, *IDENTITY_COLUMNS
    )
    return parsed_df.filter(col("record").isNotNull()).select(
        *lines.columns, "record.*"
    )


def find_missing_records(
    records: DataFrame, documents: DataFrame, *order_cols: str
) -> DataFrame:
    """Return the first record by `order_cols` for each identity missing from `documents`.

    Both sides are deduplicated on the join key first, so a heavily duplicated record is collapsed
    map-side and does not skew the join.
    """
    value_cols = [
        name for name in records.columns if name not in (*IDENTITY_COLUMNS, *order_cols)
    ]
    first_records_df = (
        records.filter(has_identity())
        .groupBy(*IDENTITY_COLUMNS)
        .agg(F.min(struct(*order_cols, *value_cols)).alias("first"))
    )
    stored_keys_df = documents.select(*IDENTITY_COLUMNS).distinct()
    return first_records_df.join(
        stored_keys_df, list(IDENTITY_COLUMNS), "left_anti"
    ).select(*IDENTITY_COLUMNS, "first.*")


def find_lost_record_positions(lines: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the email and first (file_id, line_no) of each record missing from `documents`."""
    positions_df = extract_line_identities(lines).select(
        *IDENTITY_COLUMNS, "file_id", "line_no"
    )
    return find_missing_records(positions_df, documents, "file_id", "line_no").drop(
        "password"
    )


def deduplicate_documents(documents: DataFrame) -> DataFrame:
    """Deduplicate on all six user fields, keeping the earliest document and counting its `copies`.

    Documents with a null sent_at are all kept, as duplicates look the same as separate deliveries.
    """
    null_sent_at_key = when(col("sent_at").isNull(), col("doc_id"))
    # Sorting is fastest with the highest-cardinality key first.
    dedup_cols = ["sent_at", *(name for name in USER_FIELDS if name != "sent_at")]
    return (
        documents.groupBy(*dedup_cols, null_sent_at_key)
        .agg(
            F.min(struct("created_at", "doc_id", "batch_id")).alias("kept"),
            count("*").alias("copies"),
        )
        .select(
            "kept.doc_id", *USER_FIELDS, "kept.created_at", "kept.batch_id", "copies"
        )
    )


def get_latest_per_email(documents: DataFrame) -> DataFrame:
    """Return the latest document per email, by sent_at then doc_id, and the number of `versions`.

    A null sent_at sorts before any timestamp. Supports batch and streaming DataFrames.
    """
    value_cols = ("name", "age", "password", "city")
    return (
        documents.filter(col("email").isNotNull())
        .groupBy("email")
        .agg(
            F.max(struct("sent_at", "doc_id", *value_cols)).alias("latest"),
            count("*").alias("versions"),
        )
        .select(
            "email",
            *(f"latest.{name}" for name in ("doc_id", *value_cols, "sent_at")),
            "versions",
        )
    )
