"""Audit label quality and compare alternative prediction targets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailwatch.functions.days import (
    aircraft_range_window,
    to_calendar_date,
    month_start,
)
from tailwatch.functions.numbers import is_finite
from tailwatch.operators.events import filter_valid_reports, explode_lookback_days
from tailwatch.operators.kpis import filter_complete_kpis
from tailwatch.settings import HORIZON_DAYS, KEY_COLUMNS, Target
from tailwatch.sources.scratch import materialize


def last_interruption_date(interruptions: DataFrame) -> Column:
    """Return the latest start date of any interruption as a scalar subquery."""
    return interruptions.agg(F.max(to_calendar_date("starttime"))).scalar()


def label_maturity(
    samples: DataFrame, interruptions: DataFrame, target: Target = Target()
) -> DataFrame:
    """Return each sample's label, its `maturity` and, for positives, the time it was first reported.

    A `late_positive` was reported after its horizon ended, so it was temporarily labelled
    negative. An `open` negative has a horizon that extends past the end of the log.
    """
    first_reports = (
        filter_valid_reports(interruptions, target.subsystems)
        .groupBy(KEY_COLUMNS)
        .agg(F.min("recorded_at").alias("known_at"))
    )
    positive_days = (
        explode_lookback_days(first_reports, target.horizon_days)
        .groupBy(KEY_COLUMNS)
        .agg(F.min("known_at").alias("known_at"))
    )
    is_positive = F.isnotnull("known_at")
    horizon_end = F.date_add("timeid", target.horizon_days - 1)
    maturity = (
        F.when(to_calendar_date("known_at") <= horizon_end, "positive")
        .when(is_positive, "late_positive")
        .when(horizon_end <= last_interruption_date(interruptions), "negative")
        .otherwise("open")
    )
    return samples.join(positive_days, KEY_COLUMNS, "left").select(
        *KEY_COLUMNS,
        is_positive.cast("double").alias("label"),
        "known_at",
        maturity.alias("maturity")
    )


def unanchored_events(
    availability: DataFrame, events: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return event days with no matching sample, and the labels lost under the compatibility rules.

    `missing` names the absent source. `n_labelled` counts the samples that the event makes
    positive, and `n_lost` counts those not also covered by an event that has a matching sample.
    """
    has_sensor = F.col("has_sensor")
    has_kpis = F.col("has_kpis")
    is_sample = has_sensor & has_kpis
    is_event = F.isnotnull("n_events")
    lookahead_window = aircraft_range_window(0, horizon_days - 1)
    lookback_window = aircraft_range_window(1 - horizon_days, 0)
    missing_source = (
        F.when(has_kpis, "sensor").when(has_sensor, "kpi").otherwise("both")
    )
    return (
        availability.join(events, KEY_COLUMNS, "full")
        .fillna(False, ["has_sensor", "has_kpis"])
        .withColumn("anchored", F.max(is_sample & is_event).over(lookahead_window))
        .withColumns(
            {
                "n_labelled": F.count_if(is_sample).over(lookback_window),
                "n_lost": F.count_if(is_sample & ~F.col("anchored")).over(
                    lookback_window
                ),
            }
        )
        .where(is_event & ~is_sample)
        .select(*KEY_COLUMNS, missing_source.alias("missing"), "n_labelled", "n_lost")
    )


def compat_differences(
    daily_means: DataFrame,
    utilization: DataFrame,
    events: DataFrame,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Compare monthly row and positive counts under the default and compatibility labelling rules.

    `n_labels_lost` counts samples that are positive only under the default rules. Duplicate rows
    are counted by multiplication rather than materialized.
    """
    load_counts = (
        filter_complete_kpis(utilization)
        .groupBy(KEY_COLUMNS)
        .agg(F.count("*").alias("n_loads"))
    )
    is_sample = F.isnotnull("n_loads")
    is_event = F.isnotnull("n_events")
    lookahead_window = aircraft_range_window(0, horizon_days - 1)
    is_positive = F.col("positive")
    is_compat_positive = F.col("anchored")
    fanout = F.col("n_loads") * F.coalesce("n_events", F.lit(1))
    return (
        daily_means.join(load_counts, KEY_COLUMNS)
        .join(events, KEY_COLUMNS, "full")
        .withColumn("positive", F.max(is_event).over(lookahead_window))
        .withColumn("anchored", F.max(is_event & is_sample).over(lookahead_window))
        .where(is_sample)
        .groupBy(month_start("timeid"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_positive).alias("n_positive"),
            F.sum(fanout).alias("n_compat_rows"),
            F.sum(F.when(is_compat_positive, fanout).otherwise(0)).alias(
                "n_compat_positive"
            ),
            F.count_if(is_positive & ~is_compat_positive).alias("n_labels_lost"),
        )
    )


def subsystem_label_balance(
    samples: DataFrame, interruptions: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Compute the share of samples that would be positive with each subsystem as the target."""
    sample_keys = materialize(samples.select(KEY_COLUMNS))
    events = (
        filter_valid_reports(interruptions).select("subsystem", *KEY_COLUMNS).distinct()
    )
    positive_days = (
        explode_lookback_days(events, horizon_days)
        .groupBy("subsystem", *KEY_COLUMNS)
        .agg(F.min("days_before").alias("days_before"))
    )
    return (
        positive_days.join(
            sample_keys.withColumn("is_sample", F.lit(True)), KEY_COLUMNS, "left"
        )
        .groupBy("subsystem")
        .agg(
            F.count_if(F.col("days_before") == 0).alias("n_event_days"),
            F.count("is_sample").alias("n_positive"),
        )
        .withColumn("n_samples", sample_keys.agg(F.count("*")).scalar())
        .withColumn("positive_share", F.try_divide("n_positive", "n_samples"))
        .select(
            "subsystem", "n_event_days", "n_samples", "n_positive", "positive_share"
        )
    )


def summarize_by_month(labeled_days: DataFrame) -> DataFrame:
    """Return monthly row counts, positive counts and sensor means for reconciling a merge."""
    sensor_avg = F.col("sensor_avg")
    return labeled_days.groupBy(month_start("timeid")).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct(*KEY_COLUMNS).alias("n_aircraft_days"),
        F.count_if(F.col("label") == 1).alias("n_positive"),
        F.avg(F.when(is_finite(sensor_avg), sensor_avg)).alias("sensor_mean"),
    )
