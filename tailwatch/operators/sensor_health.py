"""Health checks that detect recorder, sensor and file delivery faults."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailwatch.frames import evaluate_once
from tailwatch.functions.days import aircraft_range_window, aircraft_window, month_start
from tailwatch.functions.parsing import (
    parse_aircraft_id,
    base_name,
    content_digest,
    extract_reading_values,
)
from tailwatch.operators.readings import count_lines_per_file, parse_readings
from tailwatch.settings import KEY_COLUMNS

# Bounds the rank error of percentile_approx to 1/250 of the group size.
_QUANTILE_ACCURACY = 250
# HyperLogLog sketches with 2**14 registers estimate distinct counts with a 0.8% standard error.
_SKETCH_BITS = 14
# Relative tolerance for floating-point error between means of the same constant value.
_NOISE_TOLERANCE = 1e-14


def find_redeliveries(files_df: DataFrame) -> DataFrame:
    """Find file names delivered more than once. Multiple versions indicate a correction."""
    versions_df = files_df.groupBy(
        base_name("file_path").alias("file_name"), content_digest("content")
    ).agg(
        F.count("*").alias("n_deliveries"),
        F.min("arrived_at").alias("first_arrival"),
        F.max(F.struct("arrived_at", "file_path")).alias("latest"),
    )
    latest_delivery = F.max("latest")
    return (
        versions_df.groupBy("file_name")
        .agg(
            F.sum("n_deliveries").alias("n_deliveries"),
            F.count("*").alias("n_versions"),
            F.min("first_arrival").alias("first_arrival"),
            latest_delivery["arrived_at"].alias("last_arrival"),
            latest_delivery["file_path"].alias("latest_path"),
        )
        .where(F.col("n_deliveries") > 1)
    )


def recorder_fault_rates(files_df: DataFrame) -> DataFrame:
    """Compute unusable file counts and line rejection rates per on-board recorder."""
    n_accepted = F.sum("n_readings")
    n_rejected = F.sum("n_rejected")
    return (
        count_lines_per_file(files_df.select("file_path", "recorder_id", "content"))
        .groupBy("recorder_id")
        .agg(
            F.count("*").alias("n_files"),
            F.count_if(F.col("n_readings") == 0).alias("n_useless_files"),
            n_accepted.alias("n_readings"),
            n_rejected.alias("n_rejected"),
            F.try_divide(n_rejected, n_accepted + n_rejected).alias("reject_rate"),
        )
    )


def summarize_flights(files_df: DataFrame) -> DataFrame:
    """Compute each file's summary statistics, largest step change and stuck-sensor flag.

    Each file is a single row, so the statistics use array functions and require no shuffle.
    """
    values = F.col("values")
    min_value = F.col("value_min")
    mean = F.col("value_avg")
    count = F.size(values)

    def sum_values(transform) -> Column:
        return F.aggregate(
            values, F.lit(0.0), lambda acc, value: acc + transform(value)
        )

    abs_diffs = F.zip_with(
        F.slice(values, 1, count - 1),
        F.slice(values, 2, count - 1),
        lambda a, b: F.abs(b - a),
    )
    parsed_df = evaluate_once(
        files_df,
        aircraftid=parse_aircraft_id("file_path"),
        values=extract_reading_values("content"),
    )
    stats_df = evaluate_once(
        parsed_df.where(F.isnotnull("aircraftid") & (count > 0)),
        value_avg=sum_values(lambda value: value) / count,
        value_min=F.array_min(values),
        value_max=F.array_max(values),
    )
    is_constant = min_value == F.col("value_max")
    stddev = F.sqrt(
        sum_values(lambda value: (value - mean) * (value - mean)) / (count - 1)
    )
    return stats_df.select(
        "file_path",
        "aircraftid",
        count.cast("long").alias("n_readings"),
        "value_avg",
        "value_min",
        "value_max",
        F.when(count > 1, F.when(is_constant, 0.0).otherwise(stddev)).alias(
            "value_std"
        ),
        F.array_max(abs_diffs).alias("max_step"),
        ((count > 1) & is_constant).alias("stuck"),
    )


def find_outages(daily_means_df: DataFrame, kpis_df: DataFrame) -> DataFrame:
    """Find runs of flight days without readings. Non-flight days neither end nor extend a run."""
    flight_days_df = kpis_df.where(F.col("flightcycles") > 0).join(
        daily_means_df, KEY_COLUMNS, "left"
    )
    # Gaps and islands: the running count of days with readings is constant within an outage.
    return (
        flight_days_df.withColumn("run", F.count("n_readings").over(aircraft_window()))
        .where(F.isnull("n_readings"))
        .groupBy("aircraftid", "run")
        .agg(
            F.min("timeid").alias("first_day"),
            F.max("timeid").alias("last_day"),
            F.count("*").alias("n_days"),
            F.sum("flighthours").alias("flighthours"),
        )
        .drop("run")
    )


def detect_anomalies(
    daily_means_df: DataFrame,
    baseline_days: int = 28,
    min_baseline: int = 7,
    sigmas: float = 3.0,
) -> DataFrame:
    """Flag daily means more than `sigmas` standard deviations from the aircraft's rolling mean."""
    baseline_window = aircraft_range_window(-baseline_days, -1)
    baseline_avg = F.col("baseline_avg")
    tolerance = F.greatest(
        sigmas * F.col("baseline_std"), _NOISE_TOLERANCE * F.abs(baseline_avg)
    )
    is_outlier = F.abs(F.col("sensor_avg") - baseline_avg) > tolerance
    return daily_means_df.select(
        *KEY_COLUMNS,
        "sensor_avg",
        F.count("*").over(baseline_window).alias("n_baseline"),
        F.avg("sensor_avg").over(baseline_window).alias("baseline_avg"),
        F.stddev_samp("sensor_avg").over(baseline_window).alias("baseline_std"),
    ).withColumn("anomalous", (F.col("n_baseline") >= min_baseline) & is_outlier)


def estimate_monthly_quantiles(files_df: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of the readings per aircraft and month.

    Each task partially aggregates its rows into quantile sketches, so only the sketches are
    shuffled, even when the data is skewed towards one aircraft.
    """
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    estimates = F.percentile_approx(
        "value", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        parse_readings(files_df)
        .groupBy("aircraftid", month_start("timeid"))
        .agg(F.count("*").alias("n_readings"), estimates.alias("estimates"))
        .withColumns({name: F.col("estimates")[i] for i, name in enumerate(quantiles)})
        .drop("estimates")
    )


def estimate_reporting_activity(files_df: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct aircraft and flights over a trailing window for each day with readings.

    HyperLogLog sketches are built once per day, then merged into every window containing that day.
    """
    keyed_files_df = evaluate_once(files_df, flight=F.xxhash64(base_name("file_path")))
    daily_sketches_df = (
        parse_readings(keyed_files_df)
        .groupBy(F.col("timeid").alias("day"))
        .agg(
            F.count("*").alias("n_readings"),
            F.hll_sketch_agg(F.xxhash64("aircraftid"), _SKETCH_BITS).alias("aircraft"),
            F.hll_sketch_agg("flight", _SKETCH_BITS).alias("flights"),
        )
    )
    window_end_offsets = F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
    return (
        daily_sketches_df.withColumn("days_later", window_end_offsets)
        .groupBy(F.date_add("day", "days_later").alias("timeid"))
        .agg(
            F.sum("n_readings").alias("n_readings"),
            F.hll_sketch_estimate(F.hll_union_agg("aircraft")).alias("n_aircraft"),
            F.hll_sketch_estimate(F.hll_union_agg("flights")).alias("n_flights"),
            F.min("days_later").alias("days_since_reading"),
        )
        .where(F.col("days_since_reading") == 0)
        .drop("days_since_reading")
    )


def summarize_aircraft(readings_df: DataFrame) -> DataFrame:
    """Aggregate a readings table to file and reading counts, mean and latest date per aircraft."""
    return readings_df.groupBy("aircraftid").agg(
        F.count_distinct("file_path").alias("n_deliveries"),
        F.count("*").alias("n_readings"),
        F.avg("value").alias("value_avg"),
        F.max("timeid").alias("last_day"),
    )
