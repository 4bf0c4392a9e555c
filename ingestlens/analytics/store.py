"""Completeness checks, validation and data profiling for the user store."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count_distinct,
    explode,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from ingestlens.functions.columns import floor_div, sketch_merge_salt, or_zero
from ingestlens.functions.times import (
    DAY,
    HOUR,
    seconds_between,
    window_number,
    window_start,
)
from ingestlens.operators.documents import (
    IDENTITY_COLUMNS,
    has_identity,
    extract_line_identities,
)
from ingestlens.operators.ordered import RunningAggregate, with_running_aggregates
from ingestlens.operators.reuse import materialize
from ingestlens.schemas import AGES, CITIES, EMAIL_SUFFIX, NAME_PREFIX

_UUID_PATTERN = r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}"

# 2^14 registers give a standard error of 0.8 percent.
_HLL_PRECISION_BITS = 14


def audit_delivery(lines: DataFrame, documents: DataFrame) -> DataFrame:
    """Count the records in each shard that were lost, stored once or duplicated.

    Records are joined on email and password; those missing either are counted as `untraceable`.
    """
    sent = (
        extract_line_identities(lines)
        .groupBy(*IDENTITY_COLUMNS, "file_id")
        .agg(F.count("*").alias("lines"))
    )
    stored = documents.groupBy(*IDENTITY_COLUMNS).agg(F.count("*").alias("copies"))
    copies = col("copies")
    status_conditions = {
        "untraceable": ~has_identity(),
        "lost": has_identity() & copies.isNull(),
        "stored_once": copies == 1,
        "duplicated": copies > 1,
    }
    return (
        sent.join(stored, list(IDENTITY_COLUMNS), "left")
        .groupBy("file_id")
        .agg(
            F.sum("lines").alias("accepted_lines"),
            *(
                F.sum(when(condition, col("lines")).otherwise(0)).alias(status)
                for status, condition in status_conditions.items()
            ),
        )
    )


def summarize_delivery_by_run(
    lines: DataFrame, shards: DataFrame, documents: DataFrame
) -> DataFrame:
    """Summarize stored record counts and delivery times for each folder in `shards`.

    Delivery time runs from the shard's modified_at until the record's first copy was consumed.
    """
    sent = (
        extract_line_identities(lines)
        .groupBy(*IDENTITY_COLUMNS, "file_id", "modified_at")
        .count()
    )
    stored = documents.groupBy(*IDENTITY_COLUMNS).agg(
        F.min("created_at").alias("created_at")
    )
    count = col("count")
    delivery_seconds = seconds_between("modified_at", "created_at")
    return (
        sent.join(stored, list(IDENTITY_COLUMNS), "left")
        .groupBy("file_id")
        .agg(
            F.sum(count).alias("records"),
            F.sum(when(delivery_seconds.isNotNull(), count)).alias("stored"),
            F.sum(count * delivery_seconds).alias("total_seconds"),
            F.max(delivery_seconds).alias("most_seconds"),
        )
        .join(shards.select("file_id", "folder"), "file_id")
        .groupBy("folder")
        .agg(
            F.count("*").alias("shards"),
            F.sum("records").alias("records"),
            or_zero(F.sum("stored")).alias("stored_records"),
            (F.sum("total_seconds") / F.sum("stored")).alias("avg_delivery_seconds"),
            F.max("most_seconds").alias("max_delivery_seconds"),
        )
    )


def find_rule_violations(documents: DataFrame) -> DataFrame:
    """Return one row per document field that is `missing`, or `invalid` for a generated user."""
    rules = {
        "name": _is_full_match("name", f"{re.escape(NAME_PREFIX)}[0-9]+"),
        "age": _has_generated_age(),
        "email": col("email") == concat("name", lit(EMAIL_SUFFIX)),
        "password": _is_full_match("password", _UUID_PATTERN),
        "city": col("city").isin(*CITIES),
        "sent_at": col("sent_at") <= col("created_at"),
    }
    violations = [
        when(is_valid, None)
        .when(col(name).isNull(), "missing")
        .otherwise("invalid")
        .alias(name)
        for name, is_valid in rules.items()
    ]
    return (
        documents.select("doc_id", *violations)
        .unpivot("doc_id", list(rules), "field_name", "problem")
        .filter(col("problem").isNotNull())
    )


def compute_uniformity_statistics(documents: DataFrame) -> DataFrame:
    """Compute chi-square uniformity statistics for age, city and their joint distribution.

    Only documents with an age and city that the generator can produce are included.
    """
    observed = documents.filter(_has_generated_age() & col("city").isin(*CITIES))
    all_combinations = (
        documents.sparkSession.range(AGES.start, AGES.stop, numPartitions=1)
        .select(
            col("id").cast("int").alias("age"), explode(lit(list(CITIES))).alias("city")
        )
        .withColumn("count", lit(0))
    )
    cell_counts = (
        observed.groupBy("age", "city")
        .count()
        .unionByName(all_combinations)
        .groupingSets([["age"], ["city"], ["age", "city"]], "age", "city")
        .agg(
            _grain_label("age_city", "age", "city").alias("test_name"),
            F.sum("count").alias("count"),
        )
    )
    return cell_counts.groupBy("test_name").agg(
        F.sum("count").alias("documents"),
        try_divide(F.count("*") * var_pop("count"), avg("count")).alias("chi_square"),
        (F.count("*") - 1).cast("int").alias("degrees_of_freedom"),
        F.min("count").alias("smallest_cell"),
        F.max("count").alias("largest_cell"),
    )


def count_by_city_and_age(documents: DataFrame) -> DataFrame:
    """Count documents and distinct emails by city and age decade; `grain` labels the subtotals."""
    decade = floor_div(col("age").cast("bigint"), 10) * 10
    return (
        documents.withColumn("age_decade", decade)
        .cube("city", "age_decade")
        .agg(
            _grain_label("city_age", "city", "age", "total").alias("grain"),
            F.count("*").alias("documents"),
            count_distinct("email").alias("distinct_emails"),
        )
        .select("grain", "city", "age_decade", "documents", "distinct_emails")
    )


def estimate_hourly_distinct_users(documents: DataFrame) -> DataFrame:
    """Count documents per hour and estimate hourly and cumulative distinct emails."""
    # Hash the email first, because the HLL sketch ignores empty strings.
    email_hash = when(col("email").isNotNull(), xxhash64("email"))
    hourly_sketches = (
        documents.groupBy(
            window_start("created_at", HOUR).alias("hour_start"), sketch_merge_salt()
        )
        .agg(
            F.count("*").alias("documents"),
            hll_sketch_agg(email_hash, _HLL_PRECISION_BITS).alias("users"),
        )
        .groupBy("hour_start")
        .agg(
            F.sum("documents").alias("documents"), hll_union_agg("users").alias("users")
        )
    )
    cumulative_sketches = with_running_aggregates(
        materialize(hourly_sketches),
        order=["hour_start"],
        block=window_number("hour_start", DAY),
        so_far=RunningAggregate(hll_union_agg, "users"),
    )
    return cumulative_sketches.select(
        "hour_start",
        "documents",
        hll_sketch_estimate("users").alias("hour_users"),
        hll_sketch_estimate("so_far").alias("users_so_far"),
    )


def _has_generated_age() -> Column:
    return col("age").between(AGES[0], AGES[-1])


def _is_full_match(column_name: str, pattern: str) -> Column:
    """Check that the entire value matches `pattern`; `$` would allow a trailing newline."""
    return col(column_name).rlike(rf"\A{pattern}\z")


def _grain_label(*labels: str) -> Column:
    """Label a two-column grouping set. Label order is both, first only, second only, neither."""
    return get(lit(list(labels)), grouping_id().cast("int"))
