"""Streaming jobs for interruption reports: fleet-wide window counts and request outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tailwatch.frames import cached
from tailwatch.functions.days import to_calendar_date
from tailwatch.operators.events import aggregate_event_days, explode_lookback_days
from tailwatch.operators.requests import REQUEST_COLUMNS, parse_requests
from tailwatch.settings import KEY_COLUMNS, Target
from tailwatch.skew import salted_left_join
from tailwatch.sources.store import Commit, Store, Table
from tailwatch.streaming.sink import start_committing, start_committing_together

WINDOW_MEMBERS = Table("window_members", "window_start")
INTERRUPTION_WINDOWS = Table("interruption_windows", "window_start")
UPCOMING_INTERRUPTIONS = Table("coming_interruptions", "timeid")
REQUEST_OUTCOMES = Table("request_outcomes", "timeid", spread_by="request_id")


def start_interruption_windows(
    store: Store,
    interruptions_df: DataFrame,
    window_days: int = 7,
    every: str | None = None,
) -> StreamingQuery:
    """Count interruptions and distinct aircraft per subsystem in windows that slide by one day.

    Spark streaming aggregations do not support exact distinct counts, so each window's aircraft
    are stored in `window_members` and the affected windows are recomputed from that table.
    """
    window_keys = ["subsystem", "window_start"]
    total_interruptions = F.sum("n_interruptions").alias("n_interruptions")

    def merge_window_members(stored: DataFrame, arrivals: DataFrame) -> DataFrame:
        return (
            stored.unionByName(arrivals)
            .groupBy(*window_keys, "aircraftregistration")
            .agg(total_interruptions)
        )

    def process_batch(commit: Commit, batch_df: DataFrame) -> None:
        daily_counts_df = batch_df.groupBy(batch_df.columns).agg(
            F.count("*").alias("n_interruptions")
        )
        members_df = (
            explode_lookback_days(daily_counts_df, window_days)
            .withColumnRenamed("timeid", "window_start")
            .select(*window_keys, "aircraftregistration", "n_interruptions")
        )
        affected_weeks = commit.merge(WINDOW_MEMBERS, members_df, merge_window_members)
        window_counts_df = (
            commit.read(WINDOW_MEMBERS, affected_weeks)
            .groupBy(window_keys)
            .agg(
                total_interruptions, F.count("aircraftregistration").alias("n_aircraft")
            )
        )
        commit.replace(INTERRUPTION_WINDOWS, window_counts_df, affected_weeks)

    reports_df = interruptions_df.dropna(subset=["starttime", "subsystem"]).select(
        "subsystem",
        "aircraftregistration",
        to_calendar_date("starttime").alias("timeid"),
    )
    return start_committing(store, reports_df, process_batch, every)


def _merge_upcoming_interruptions(stored: DataFrame, arrivals: DataFrame) -> DataFrame:
    return (
        stored.unionByName(arrivals)
        .groupBy(KEY_COLUMNS)
        .agg(
            F.sum("n_events").alias("n_events"),
            F.min("first_start").alias("first_start"),
        )
    )


def start_request_outcomes(
    store: Store,
    requests_df: DataFrame,
    interruptions_df: DataFrame,
    target: Target = Target(),
    every: str | None = None,
) -> StreamingQuery:
    """Label each dated request with the interruptions in its horizon, updating as reports arrive.

    Reports are pre-aggregated per affected aircraft-day, which avoids a many-to-many join on days
    with many requests and reports. Either side of the join may arrive first.
    """

    def process_batch(
        commit: Commit, new_requests_df: DataFrame, new_reports_df: DataFrame
    ) -> None:
        new_upcoming_df = explode_lookback_days(
            aggregate_event_days(new_reports_df, target.subsystems), target.horizon_days
        )
        reported_weeks = commit.merge(
            UPCOMING_INTERRUPTIONS,
            new_upcoming_df.select(*KEY_COLUMNS, "n_events", "first_start"),
            _merge_upcoming_interruptions,
        )
        with cached(
            parse_requests(new_requests_df).where(F.isnotnull("timeid"))
        ) as parsed_requests_df:
            affected_weeks = {
                *reported_weeks,
                *REQUEST_OUTCOMES.periods_of(parsed_requests_df),
            }
            if commit.has(REQUEST_OUTCOMES):
                existing_requests_df = commit.read(
                    REQUEST_OUTCOMES, affected_weeks
                ).select(REQUEST_COLUMNS)
                parsed_requests_df = parsed_requests_df.unionByName(
                    existing_requests_df
                ).distinct()
            upcoming_df = commit.read(UPCOMING_INTERRUPTIONS, affected_weeks)
            outcomes_df = salted_left_join(
                parsed_requests_df, KEY_COLUMNS, [upcoming_df], spread_by=["request_id"]
            ).select(
                *REQUEST_COLUMNS,
                F.zeroifnull("n_events").alias("n_interruptions"),
                "first_start",
                F.isnotnull("n_events").cast("double").alias("label"),
            )
            commit.replace(REQUEST_OUTCOMES, outcomes_df, affected_weeks)

    return start_committing_together(
        store, [requests_df, interruptions_df], process_batch, every
    )
