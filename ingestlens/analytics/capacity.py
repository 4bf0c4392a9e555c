"""Capacity planning from recorded traffic: envelope size, trigger interval, pushes, batch cap."""

import math
from collections.abc import Sequence
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    stack,
    unix_micros,
)

from ingestlens import defaults
from ingestlens.functions.columns import byte_size
from ingestlens.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    micros_between,
    utc_date,
    window_number,
    window_start,
)
from ingestlens.operators.ordered import RunningAggregate, with_running_aggregates
from ingestlens.operators.shards import (
    assign_envelope_slots,
    validate_lines,
    split_by_validity,
)


def simulate_envelope_sizes(
    lines: DataFrame, sizes: Sequence[int] = (100, 500, 2_000, 10_000)
) -> DataFrame:
    """Simulate the requests needed to send the valid shard records at each envelope size.

    Larger envelopes mean fewer requests, until shards are too short to fill them or
    `largest_bytes`, measured before timestamping, approaches the gateway's limit.
    """
    chunk_size = math.gcd(*sizes)
    records, _ = split_by_validity(validate_lines(lines))
    record_sizes = records.select(
        "file_id", "line_no", byte_size("line").alias("bytes")
    )
    chunks = (
        assign_envelope_slots(record_sizes, chunk_size, positions=lines)
        .groupBy("file_id", "chunk_no")
        .agg(count("*").alias("records"), F.sum("bytes").alias("bytes"))
    )
    envelope_no = call_function(
        "div", col("chunk_no") * chunk_size, col("envelope_size")
    )
    return (
        chunks.withColumn("envelope_size", explode(lit(list(sizes))))
        .groupBy("envelope_size", "file_id", envelope_no)
        .agg(F.sum("records").alias("records"), F.sum("bytes").alias("bytes"))
        .groupBy("envelope_size")
        .agg(
            count("*").alias("envelopes"),
            count_if(col("records") == col("envelope_size")).alias("full_envelopes"),
            avg("records").alias("avg_records"),
            F.max("bytes").alias("largest_bytes"),
        )
    )


def simulate_trigger_intervals(
    messages: DataFrame, intervals_ms: Sequence[int] = (500, 2_000, 10_000, 60_000)
) -> DataFrame:
    """Simulate batch sizes, wait time and peak throughput for each trigger interval.

    The topic is scanned once and pre-aggregated into time slots that evenly divide every interval.
    """
    slot = window_start("appended_at", timedelta(milliseconds=math.gcd(*intervals_ms)))
    slot_totals = messages.groupBy(unix_micros(slot).alias("slot")).agg(
        count("*").alias("size"),
        F.sum(micros_between(slot, "appended_at")).alias("into_slot"),
    )
    interval_micros = col("interval_ms").cast("bigint") * 1000
    slot_offset = pmod("slot", interval_micros)
    total_wait = (interval_micros - slot_offset).cast("double") * col("size") - col(
        "into_slot"
    )
    return (
        slot_totals.withColumn("interval_ms", explode(lit(list(intervals_ms))))
        .groupBy("interval_ms", col("slot") - slot_offset)
        .agg(F.sum("size").alias("size"), F.sum(total_wait).alias("waited"))
        .groupBy("interval_ms")
        .agg(
            count("*").alias("batches"),
            F.max("size").alias("max_batch"),
            avg("size").alias("avg_batch"),
            (F.sum("waited") / F.sum("size") / MICROS_PER_SECOND).alias(
                "avg_wait_seconds"
            ),
        )
        .withColumn("peak_throughput", col("max_batch") / (col("interval_ms") / 1000))
    )


def count_hourly_pushes(
    visits: DataFrame, notices: DataFrame, reports: DataFrame
) -> DataFrame:
    """Count the messages the gateway pushed to open dashboard pages in each hour with an update.

    Each notice or report counts toward `updates` and is pushed to every page open at that time.
    Open pages are a running sum of open and close events, which avoids joining updates to visits.
    """
    valid_visits = visits.where(
        coalesce(col("closed_at") > col("opened_at"), lit(True))
    )
    events = stack(lit(2), "opened_at", lit(1), "closed_at", lit(-1)).alias(
        "at", "step"
    )
    update_columns = (col("arrived_at").alias("at"), lit(0).alias("step"))
    timeline = (
        valid_visits.select(events)
        .where(col("at").isNotNull())
        .unionByName(notices.select(*update_columns))
        .unionByName(reports.select(*update_columns))
        .groupBy("at")
        .agg(F.sum("step").alias("change"), count_if(col("step") == 0).alias("updates"))
    )
    return (
        with_running_aggregates(
            timeline, order=["at"], viewers=RunningAggregate(F.sum, "change")
        )
        .where(col("updates") > 0)
        .groupBy(window_start("at", HOUR).alias("hour_start"))
        .agg(
            F.sum("updates").alias("updates"),
            F.max("viewers").alias("peak_viewers"),
            F.sum(col("updates") * col("viewers")).alias("pushes"),
        )
    )


def compute_min_batch_caps(
    notices: DataFrame,
    allowed_triggers: Sequence[int] = (1, 5, 15, 30),
    interval: timedelta = defaults.INTERVAL,
    default_cap: int = defaults.BATCH_CAP,
) -> DataFrame:
    """Compute the daily minimum batch cap that consumes every record within each trigger limit.

    Each day starts with an empty queue. Notices are pre-aggregated per trigger, so a day's series
    is bounded (43,200 triggers by default) regardless of traffic volume.
    """

    def compute_daily_caps(day_pdf: pd.DataFrame) -> pd.DataFrame:
        day_pdf = day_pdf.sort_values("trigger")
        triggers = day_pdf["trigger"].to_numpy()
        arrivals = day_pdf["offered"].to_numpy()
        return pd.DataFrame(
            {
                "arrived_on": day_pdf["arrived_on"].iloc[0],
                "allowed_triggers": allowed_triggers,
                "min_cap": [
                    _find_min_cap(triggers, arrivals, limit)
                    for limit in allowed_triggers
                ],
            }
        )

    return (
        notices.where(col("record_count") > 0)
        .groupBy(
            utc_date("arrived_at").alias("arrived_on"),
            window_number("arrived_at", interval).alias("trigger"),
        )
        .agg(F.sum("record_count").alias("offered"))
        .groupBy("arrived_on")
        .applyInPandas(
            compute_daily_caps, "arrived_on date, allowed_triggers int, min_cap bigint"
        )
        .withColumn("default_suffices", col("min_cap") <= default_cap)
    )


def _find_min_cap(triggers: np.ndarray, arrivals: np.ndarray, max_triggers: int) -> int:
    """Find the smallest batch cap that consumes every record within `max_triggers` triggers.

    A cap is sufficient if the arrivals from any trigger i to j fit in j - i + `max_triggers`
    batches. Each iteration raises the cap just enough to fit the range with the largest overflow.
    """
    offsets = triggers - triggers[0]
    totals = np.cumsum(arrivals)
    prior_totals = totals - arrivals
    cap = 1
    while True:
        slack = prior_totals - cap * offsets
        end = int(np.argmax(totals - cap * offsets - np.minimum.accumulate(slack)))
        start = int(np.argmin(slack[: end + 1]))
        num_records = int(totals[end] - prior_totals[start])
        num_batches = int(offsets[end] - offsets[start]) + max_triggers
        if num_records <= cap * num_batches:
            return cap
        cap = (num_records + num_batches - 1) // num_batches
