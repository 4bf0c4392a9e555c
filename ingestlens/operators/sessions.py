"""Sessionization: start a new session whenever inactivity exceeds a given gap.

Events are first aggregated into slots, tumbling windows as long as the gap. Events in one slot
always share a session, so slots can be aggregated in any order, including on a stream, and merged
afterwards. A hot key then produces one row per slot regardless of its event count.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from ingestlens.functions.times import micros_between, duration_to_micros, window_number
from ingestlens.operators.ordered import (
    RunningAggregate,
    position_block,
    with_running_aggregates,
)


def aggregate_session_slots(
    events: DataFrame,
    by: Sequence[str],
    time_col: str,
    gap: timedelta,
    *aggregates: Column
) -> DataFrame:
    """Return one row per group and `slot`, with `first_at`, `last_at` and the `aggregates`."""
    return events.groupBy(*by, window_number(time_col, gap).alias("slot")).agg(
        F.min(time_col).alias("first_at"), F.max(time_col).alias("last_at"), *aggregates
    )


def with_session_start(
    slots: DataFrame, by: Sequence[str], gap: timedelta
) -> DataFrame:
    """Add `started_at`, which identifies each slot's session. `slots` is read several times."""
    previous_slots = slots.select(
        *by, (col("slot") + 1).alias("slot"), col("last_at").alias("previous_at")
    )
    is_same_session = micros_between("previous_at", "first_at") <= duration_to_micros(
        gap
    )
    return with_running_aggregates(
        slots.join(previous_slots, [*by, "slot"], "left"),
        by=by,
        order=["slot"],
        block=position_block("slot"),
        started_at=RunningAggregate(
            F.max, when(is_same_session, None).otherwise(col("first_at"))
        ),
    ).drop("previous_at")
