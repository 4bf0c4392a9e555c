"""Formatting for dashboard metrics and feed lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    format_number,
    format_string,
    lit,
    replace,
    upper,
)

from ingestlens.functions.columns import ColumnOrName
from ingestlens.functions.times import time_of_day


def format_whole_number(value: ColumnOrName) -> Column:
    """Format a number like `12,500`. Ties round away from zero, and zero is unsigned."""
    return _format_number(value, 0)


def format_three_decimals(value: ColumnOrName) -> Column:
    """Format a number like `1200.250`. Ties round away from zero, and zero is unsigned."""
    return replace(_format_number(value, 3), lit(","))


def format_feed_line(
    shown_at: Column, name: Column, age: Column, city: Column
) -> Column:
    """Format a line like `[08:05:09] LYON User_7 (41 yo) ingested.`; missing values print as null."""
    city_label = upper(coalesce(city, lit("null")))
    return format_string(
        "[%s] %s %s (%s yo) ingested.", time_of_day(shown_at), city_label, name, age
    )


def _format_number(value: ColumnOrName, decimals: int) -> Column:
    # Round HALF_UP first, because format_number uses HALF_EVEN rounding.
    return format_number(F.round(value, decimals), decimals)
