"""Date and time helpers. Timestamps are wall-clock values, so results are time zone independent."""

from datetime import datetime

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def to_calendar_date(timestamp: str) -> Column:
    """Return the calendar date of a timestamp column."""
    return F.col(timestamp).cast("date")


def epoch_minutes(timestamp: str) -> Column:
    """Return the number of whole wall-clock minutes since the Unix epoch."""
    hours = F.unix_date(to_calendar_date(timestamp)).cast("long") * 24 + F.hour(
        timestamp
    )
    return hours * 60 + F.minute(timestamp)


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month").alias("month_start")


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(day, "week").alias("week_start")


def timestamp_ntz_literal(timestamp: datetime | str) -> Column:
    """Return a timestamp literal without a time zone."""
    return F.lit(str(timestamp)).cast("timestamp_ntz")


def aircraft_window() -> WindowSpec:
    """Return a window partitioned by aircraft and ordered by date.

    Use it on tables with one row per aircraft-day, so that partition size is bounded by the number
    of days regardless of how many readings or reports the aircraft has.
    """
    return Window.partitionBy("aircraftid").orderBy(F.unix_date("timeid"))


def aircraft_range_window(start: int, end: int) -> WindowSpec:
    """Return a per-aircraft window from `start` to `end` calendar days after the current row."""
    return aircraft_window().rangeBetween(start, end)
