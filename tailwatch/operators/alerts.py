"""Maintenance planning reports and performance metrics derived from daily scores.

`scores_df` has one row per aircraft-day, with `probability` and `prediction`. A prediction of 1 is
an alert.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tailwatch.functions import metrics
from tailwatch.functions.days import aircraft_window, week_start
from tailwatch.operators.events import aggregate_event_days, explode_lookback_days
from tailwatch.operators.label_audit import last_interruption_date
from tailwatch.operators.labels import label_horizon
from tailwatch.settings import HORIZON_DAYS, KEY_COLUMNS, Target


def _is_alert() -> Column:
    return F.col("prediction") == 1


def build_watch_list(scores_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` highest-risk aircraft per day, breaking ties by higher sensor mean.

    Spark applies the rank limit in every task before the shuffle, so no task sorts a whole day.
    """
    risk_window = Window.partitionBy("timeid").orderBy(
        F.desc("probability"), F.round("sensor_avg", 6).desc(), "aircraftid"
    )
    return (
        scores_df.withColumn("risk_rank", F.row_number().over(risk_window))
        .where(F.col("risk_rank") <= top_n)
        .select(
            "timeid",
            "risk_rank",
            "aircraftid",
            "probability",
            "prediction",
            "sensor_avg",
        )
    )


def compute_lead_times(
    scores_df: DataFrame, events_df: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """For each event day, report whether an alert fired within the horizon, and its lead time."""
    outcome = (
        F.when(F.col("n_scored") == 0, "unscored")
        .when(F.col("n_alerts") == 0, "missed")
        .otherwise("warned")
    )
    return (
        explode_lookback_days(events_df, horizon_days)
        .join(scores_df, KEY_COLUMNS, "left")
        .groupBy(F.col("event_day").alias("timeid"), "aircraftid")
        .agg(
            F.count("prediction").alias("n_scored"),
            F.count_if(_is_alert()).alias("n_alerts"),
            F.max(F.when(_is_alert(), F.col("days_before"))).alias("lead_days"),
        )
        .withColumn("outcome", outcome)
    )


def find_alert_episodes(
    scores_df: DataFrame, events_df: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Sessionize alerts into episodes, ended by a negative prediction or a gap >= `horizon_days`.

    An episode is `confirmed` if an interruption occurred within the horizon of any of its alerts.
    """
    window = aircraft_window()
    gap_days = F.datediff("timeid", F.lag("timeid").over(window))
    return (
        label_horizon(scores_df, events_df, horizon_days)
        .withColumn("breaks", ~_is_alert() | (gap_days >= horizon_days))
        .withColumn("episode", F.count_if("breaks").over(window))
        .where(_is_alert())
        .groupBy("aircraftid", "episode")
        .agg(
            F.min("timeid").alias("first_day"),
            F.max("timeid").alias("last_day"),
            F.count("*").alias("n_alerts"),
            F.max("probability").alias("peak_probability"),
            (F.max("label") == 1).alias("confirmed"),
        )
        .drop("episode")
    )


def schedule_inspections(
    scores_df: DataFrame, coverage_days: int = HORIZON_DAYS
) -> DataFrame:
    """Open an inspection for each alert that is not covered by an earlier inspection.

    Each inspection depends on the previous one, so each aircraft's alert dates are folded in order.
    The collected array has at most one entry per calendar day, so data skew does not inflate it.
    """

    def make_inspection(opened_on: Column, n_alerts: Column) -> Column:
        return F.struct(
            opened_on.alias("opened_on"), n_alerts.cast("long").alias("n_alerts")
        )

    def add_alert(inspections: Column, day: Column) -> Column:
        latest = F.try_element_at(inspections, F.lit(-1))
        updated = make_inspection(latest["opened_on"], latest["n_alerts"] + 1)
        return F.when(
            F.datediff(day, latest["opened_on"]) < coverage_days,
            F.array_append(F.slice(inspections, 1, F.size(inspections) - 1), updated),
        ).otherwise(F.array_append(inspections, make_inspection(day, F.lit(1))))

    empty_schedule = F.array().cast("array<struct<opened_on: date, n_alerts: bigint>>")
    schedule = F.aggregate("alert_days", empty_schedule, add_alert)
    return (
        scores_df.where(_is_alert())
        .groupBy("aircraftid")
        .agg(F.sort_array(F.collect_set("timeid")).alias("alert_days"))
        .select("aircraftid", F.posexplode(schedule).alias("position", "inspection"))
        .select(
            "aircraftid", (F.col("position") + 1).alias("inspection_no"), "inspection.*"
        )
    )


def compute_calibration(
    scores_df: DataFrame, interruptions_df: DataFrame, target: Target = Target()
) -> DataFrame:
    """Compute the observed interruption rate for each predicted probability.

    A class-weighted tree assumes equal class priors, so its probabilities overestimate the risk.
    Days whose horizon extends past the end of the interruption log are excluded.
    """
    is_observed = F.date_add(
        "timeid", target.horizon_days - 1
    ) <= last_interruption_date(interruptions_df)
    events_df = aggregate_event_days(interruptions_df, target.subsystems)
    return (
        label_horizon(scores_df, events_df, target.horizon_days)
        .where(is_observed)
        .groupBy("probability")
        .agg(
            F.count("*").alias("n_samples"),
            F.count_if(F.col("label") == 1).alias("n_positive"),
            F.avg("label").alias("observed_risk"),
        )
    )


def compute_weekly_metrics(
    scores_df: DataFrame, interruptions_df: DataFrame, target: Target = Target()
) -> DataFrame:
    """Compute weekly confusion counts, accuracy, recall and precision against actual outcomes.

    A week is `settled` once the interruption log covers the full horizon of its last day (Sunday).
    """
    events_df = aggregate_event_days(interruptions_df, target.subsystems)
    last_horizon_end = F.date_add("week_start", 6 + target.horizon_days - 1)
    is_settled = F.coalesce(
        last_interruption_date(interruptions_df) >= last_horizon_end, F.lit(False)
    )
    return (
        label_horizon(scores_df, events_df, target.horizon_days)
        .groupBy(week_start("timeid"), "prediction")
        .agg(*metrics.class_count_aggs())
        .groupBy("week_start")
        .agg(*metrics.confusion_count_aggs())
        .select("*", metrics.accuracy(), metrics.recall(), metrics.precision())
        .withColumn("settled", is_settled)
    )
