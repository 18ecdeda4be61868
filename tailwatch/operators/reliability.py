"""Subsystem reliability metrics: failure rates, usage between failures and pre-failure trends."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tailwatch.frames import union_all
from tailwatch.functions.days import aircraft_window, to_calendar_date, month_start
from tailwatch.operators.events import filter_valid_reports, explode_lookback_days
from tailwatch.settings import FEATURE_COLUMNS, HORIZON_DAYS, KEY_COLUMNS


def interruption_rates(interruptions: DataFrame, kpis: DataFrame) -> DataFrame:
    """Compute monthly interruptions per subsystem, with rates per 1,000 fleet hours and cycles."""
    counts = (
        interruptions.dropna(subset=["starttime", "subsystem"])
        .groupBy(month_start(to_calendar_date("starttime")), "subsystem")
        .agg(
            F.count("*").alias("n_interruptions"),
            F.count_distinct("aircraftregistration").alias("n_aircraft"),
        )
    )
    usage = kpis.groupBy(month_start("timeid")).agg(
        F.sum("flighthours").alias("fleet_hours"),
        F.sum("flightcycles").alias("fleet_cycles"),
    )

    def rate_per_thousand(usage_column: str) -> Column:
        return F.when(
            F.col(usage_column) > 0,
            1000 * F.col("n_interruptions") / F.col(usage_column),
        )

    return (
        counts.join(usage, "month_start", "left")
        .fillna(0.0, ["fleet_hours", "fleet_cycles"])
        .withColumn("per_1000_hours", rate_per_thousand("fleet_hours"))
        .withColumn("per_1000_cycles", rate_per_thousand("fleet_cycles"))
    )


def compute_usage_between_events(events: DataFrame, kpis: DataFrame) -> DataFrame:
    """For each event day, compute the days, hours and cycles since the aircraft's previous event."""
    timeline = union_all(
        [kpis, events.select(*KEY_COLUMNS, F.col("timeid").alias("event_day"))]
    )
    lookahead_window = Window.partitionBy("aircraftid").orderBy(F.desc("timeid"))
    intervals = (
        timeline.withColumn("next_event", F.min("event_day").over(lookahead_window))
        .where(F.isnotnull("next_event"))
        .groupBy(F.col("next_event").alias("timeid"), "aircraftid")
        .agg(
            F.count("flighthours").alias("n_kpi_days"),
            F.coalesce(F.sum("flighthours"), F.lit(0.0)).alias("flighthours"),
            F.coalesce(F.sum("flightcycles"), F.lit(0.0)).alias("flightcycles"),
        )
    )
    return (
        intervals.withColumn("previous_day", F.lag("timeid").over(aircraft_window()))
        .withColumn("gap_days", F.datediff("timeid", "previous_day"))
        .select(
            *KEY_COLUMNS,
            "previous_day",
            "gap_days",
            "n_kpi_days",
            "flighthours",
            "flightcycles"
        )
    )


def find_recurring_faults(
    interruptions: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Find chains of two or more failure days for the same aircraft and subsystem.

    Failure days are sessionized: a gap of `horizon_days` or more starts a new chain.
    """
    group_keys = ["aircraftid", "subsystem"]
    daily_counts = (
        filter_valid_reports(interruptions)
        .groupBy(*group_keys, "timeid")
        .agg(F.count("*").alias("n_rows"))
    )
    window = Window.partitionBy(group_keys).orderBy("timeid")
    gap_days = F.datediff("timeid", F.lag("timeid").over(window))
    return (
        daily_counts.withColumn("breaks", gap_days >= horizon_days)
        .withColumn("chain", F.count_if("breaks").over(window))
        .groupBy(*group_keys, "chain")
        .agg(
            F.min("timeid").alias("first_day"),
            F.max("timeid").alias("last_day"),
            F.count("*").alias("n_days"),
            F.sum("n_rows").alias("n_interruptions"),
        )
        .where(F.col("n_days") > 1)
        .drop("chain")
    )


def feature_run_up(
    samples: DataFrame, events: DataFrame, n_days: int = 14
) -> DataFrame:
    """Compute the mean of each feature by days before an event, including the event day itself."""
    event_samples = (
        explode_lookback_days(events, n_days)
        .join(samples, KEY_COLUMNS)
        .select("days_before", *FEATURE_COLUMNS)
    )
    offsets = samples.sparkSession.range(n_days, numPartitions=1)
    return (
        union_all(
            [
                event_samples,
                offsets.select(F.col("id").cast("int").alias("days_before")),
            ]
        )
        .groupBy("days_before")
        .agg(
            F.count("sensor_avg").alias("n_pairs"),
            *[F.avg(name).alias(name) for name in FEATURE_COLUMNS]
        )
    )
