"""Data quality reports on source completeness, validity and timeliness."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tailwatch.frames import union_all
from tailwatch.functions.days import to_calendar_date, month_start
from tailwatch.functions.numbers import all_finite
from tailwatch.models.matrix import is_usable
from tailwatch.operators.readings import count_lines_per_file, parse_readings
from tailwatch.settings import KEY_COLUMNS, KPI_COLUMNS


def _aggregate_checks(df: DataFrame, **checks: tuple[Column, Column]) -> DataFrame:
    """Return one row per check. Each check is a pair of aggregates: (rows checked, rows failed)."""
    results = [
        F.struct(
            F.lit(name).alias("check_name"),
            F.coalesce(n_checked, F.lit(0)).alias("n_checked"),
            F.coalesce(n_failed, F.lit(0)).alias("n_failed"),
        )
        for name, (n_checked, n_failed) in checks.items()
    ]
    return df.agg(F.array(*results).alias("results")).select(F.inline("results"))


def _file_checks(files: DataFrame) -> DataFrame:
    is_empty = F.isnull("content") | (F.col("content") == "")
    line_counts = count_lines_per_file(
        files.select("file_path", "content", is_empty.alias("is_empty"))
    )
    return _aggregate_checks(
        line_counts,
        bad_file_name=(F.count("*"), F.count_if(F.isnull("aircraftid"))),
        no_content=(F.count("*"), F.count_if("is_empty")),
        rejected_line=(
            F.sum(F.col("n_readings") + F.col("n_rejected")),
            F.sum("n_rejected"),
        ),
    )


def _kpi_checks(utilization: DataFrame) -> DataFrame:
    daily_counts = utilization.groupBy(KEY_COLUMNS).agg(
        F.count("*").alias("n_rows"),
        F.count_if(~all_finite(KPI_COLUMNS)).alias("n_incomplete"),
    )
    n_rows = F.col("n_rows")
    return _aggregate_checks(
        daily_counts,
        incomplete_kpi=(F.sum(n_rows), F.sum("n_incomplete")),
        repeated_kpi_key=(F.sum(n_rows), F.sum(F.when(n_rows > 1, n_rows))),
    )


def _interruption_checks(interruptions: DataFrame, utilization: DataFrame) -> DataFrame:
    is_incomplete = (
        F.isnull("aircraftregistration") | F.isnull("starttime") | F.isnull("subsystem")
    )
    aircraft_counts = interruptions.groupBy(
        F.col("aircraftregistration").alias("aircraftid")
    ).agg(F.count("*").alias("n_rows"), F.count_if(is_incomplete).alias("n_incomplete"))
    known_aircraft = (
        utilization.select("aircraftid").distinct().withColumn("known", F.lit(True))
    )
    is_unknown = F.isnotnull("aircraftid") & F.isnull("known")
    return _aggregate_checks(
        aircraft_counts.join(known_aircraft, "aircraftid", "left"),
        incomplete_event=(F.sum("n_rows"), F.sum("n_incomplete")),
        unknown_aircraft=(F.sum("n_rows"), F.sum(F.when(is_unknown, F.col("n_rows")))),
    )


def validation_report(
    files: DataFrame,
    utilization: DataFrame,
    interruptions: DataFrame,
    labeled_days: DataFrame,
) -> DataFrame:
    """Run eight checks for rows that would fail a strict build or silently distort a lenient one."""
    results = [
        _file_checks(files),
        _kpi_checks(utilization),
        _interruption_checks(interruptions, utilization),
        _aggregate_checks(
            labeled_days, unusable_row=(F.count("*"), F.count_if(~is_usable()))
        ),
    ]
    return union_all(results).withColumn("passed", F.col("n_failed") == 0)


def source_coverage(availability: DataFrame) -> DataFrame:
    """Count the days with both sources and with only one, per aircraft and month."""
    has_sensor = F.col("has_sensor")
    has_kpis = F.col("has_kpis")
    days_both = F.count_if(has_sensor & has_kpis)
    return availability.groupBy("aircraftid", month_start("timeid")).agg(
        days_both.alias("days_both"),
        F.count_if(~has_kpis).alias("days_sensor_only"),
        F.count_if(~has_sensor).alias("days_kpi_only"),
        (days_both / F.count("*")).alias("coverage"),
    )


def source_lateness(
    files: DataFrame, utilization: DataFrame, interruptions: DataFrame
) -> DataFrame:
    """Compute each source's distribution of lag from event date to arrival, in calendar days."""

    def compute_lags(
        source: str, df: DataFrame, event_column: str, arrival_column: str
    ) -> DataFrame:
        lag = F.datediff(
            to_calendar_date(arrival_column), to_calendar_date(event_column)
        )
        valid_df = df.where(F.isnotnull(event_column))
        return valid_df.select(F.lit(source).alias("source"), lag.alias("lag_days"))

    lags = union_all(
        [
            compute_lags("sensor", parse_readings(files), "timeid", "arrived_at"),
            compute_lags("kpi", utilization, "timeid", "loaded_at"),
            compute_lags("interruption", interruptions, "starttime", "recorded_at"),
        ]
    )
    # Window partitions stay small: they hold one row per distinct lag.
    source_window = Window.partitionBy("source")
    cumulative_share = F.sum("n_rows").over(source_window.orderBy("lag_days")) / F.sum(
        "n_rows"
    ).over(source_window)
    return (
        lags.groupBy("source", "lag_days")
        .agg(F.count("*").alias("n_rows"))
        .withColumn("cumulative_share", cumulative_share)
    )
