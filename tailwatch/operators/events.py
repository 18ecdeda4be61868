"""Aggregate the maintenance log to the aircraft-days on which interruptions started."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailwatch.functions.days import to_calendar_date
from tailwatch.settings import HORIZON_DAYS, KEY_COLUMNS, NAVIGATION_SUBSYSTEM


def filter_valid_reports(
    interruptions: DataFrame, subsystems: Sequence[str] | None = None
) -> DataFrame:
    """Keep reports with a non-null aircraft, start time and subsystem, and add the key columns.

    If `subsystems` is given, keep only reports whose code matches one of them exactly.
    """
    subsystem = F.col("subsystem")
    subsystem_filter = (
        subsystem.isNotNull() if subsystems is None else subsystem.isin(*subsystems)
    )
    has_key = F.isnotnull("aircraftregistration") & F.isnotnull("starttime")
    return interruptions.where(subsystem_filter & has_key).withColumns(
        {
            "timeid": to_calendar_date("starttime"),
            "aircraftid": F.col("aircraftregistration"),
        }
    )


def aggregate_event_days(
    interruptions: DataFrame, subsystems: Sequence[str] = (NAVIGATION_SUBSYSTEM,)
) -> DataFrame:
    """Return `n_events` and `first_start` for each aircraft-day with an interruption."""
    return (
        filter_valid_reports(interruptions, subsystems)
        .groupBy(KEY_COLUMNS)
        .agg(F.count("*").alias("n_events"), F.min("starttime").alias("first_start"))
    )


def explode_lookback_days(events: DataFrame, n_days: int) -> DataFrame:
    """Explode each event into `n_days` rows, covering the event day and the preceding days.

    `timeid` is shifted back by `days_before`; `event_day` keeps the original date. This turns a
    "within the next n days" range join into an equi-join on the aircraft-day, at the cost of
    expanding only the sparse events side.
    """
    return (
        events.withColumnRenamed("timeid", "event_day")
        .withColumn(
            "days_before", F.explode(F.sequence(F.lit(0), F.lit(n_days - 1), F.lit(1)))
        )
        .withColumn("timeid", F.date_sub("event_day", "days_before"))
    )


def get_warning_days(events: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Return one row per aircraft-day that has an interruption on a later day within the horizon."""
    return (
        explode_lookback_days(events, horizon_days)
        .where(F.col("days_before") > 0)
        .groupBy(KEY_COLUMNS)
        .agg(
            F.count("*").alias("n_event_days"),
            F.min("event_day").alias("next_event_day"),
        )
    )
