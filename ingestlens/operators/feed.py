"""The dashboard's feed of recently ingested users."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import arrays_zip, col, desc, posexplode, row_number

from ingestlens import defaults
from ingestlens.functions.display import format_feed_line
from ingestlens.functions.times import next_trigger, window_start

_ARRIVAL_ORDER = ("arrived_at", "notice_id", "pos")


def explode_notice_samples(
    notices: DataFrame, tick: timedelta = defaults.TICK
) -> DataFrame:
    """Return one row per sample with its `tick_start`. Email and password are never read."""
    display_fields = arrays_zip(
        *(col("samples")[name].alias(name) for name in ("name", "age", "city"))
    )
    return notices.select(
        window_start("arrived_at", tick).alias("tick_start"),
        "arrived_at",
        "notice_id",
        posexplode(display_fields).alias("pos", "sample"),
    ).select("tick_start", *_ARRIVAL_ORDER, "sample.name", "sample.age", "sample.city")


def limit_samples_per_tick(
    samples: DataFrame, samples_per_tick: int = defaults.SAMPLES_PER_TICK
) -> DataFrame:
    """Keep the latest `samples_per_tick` samples in each tick.

    Spark applies this limit in each task before the shuffle, so a burst does not cause skew.
    """
    newest_first = Window.partitionBy("tick_start").orderBy(*map(desc, _ARRIVAL_ORDER))
    ranked = samples.withColumn("recency", row_number().over(newest_first))
    return ranked.filter(col("recency") <= samples_per_tick).drop("recency")


def get_recent_samples(
    notices: DataFrame,
    tick: timedelta = defaults.TICK,
    samples_per_tick: int = defaults.SAMPLES_PER_TICK,
) -> DataFrame:
    """Return the samples displayed at each refresh, numbered oldest first within each tick."""
    oldest_first = Window.partitionBy("tick_start").orderBy(*_ARRIVAL_ORDER)
    return limit_samples_per_tick(
        explode_notice_samples(notices, tick), samples_per_tick
    ).select(
        "tick_start",
        row_number().over(oldest_first).alias("sample_no"),
        "notice_id",
        "name",
        "age",
        "city",
    )


def build_feed_lines(
    samples: DataFrame,
    max_lines: int = defaults.FEED_LINES,
    tick: timedelta = defaults.TICK,
    samples_per_tick: int = defaults.SAMPLES_PER_TICK,
) -> DataFrame:
    """Return the feed's first `max_lines` samples with their `line_no` and formatted `line`.

    Each refresh prepends its samples, so the order is newest tick first, then oldest sample first.
    """
    feed_order = (desc("tick_start"), *_ARRIVAL_ORDER)
    line = format_feed_line(
        next_trigger("tick_start", tick), col("name"), col("age"), col("city")
    )
    return (
        limit_samples_per_tick(samples, samples_per_tick)
        .orderBy(*feed_order)
        .limit(max_lines)
        .withColumns(
            {"line_no": row_number().over(Window.orderBy(*feed_order)), "line": line}
        )
    )
