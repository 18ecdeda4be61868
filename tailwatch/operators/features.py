"""Build the four model features per aircraft-day, shared by training and scoring."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailwatch.frames import union_all
from tailwatch.operators.kpis import filter_complete_kpis, current_kpis
from tailwatch.operators.readings import daily_means, parse_readings
from tailwatch.settings import FEATURE_COLUMNS, KEY_COLUMNS


def join_features(daily_means: DataFrame, kpis: DataFrame) -> DataFrame:
    """Inner-join daily sensor means with the latest KPIs, dropping days missing on either side."""
    return daily_means.join(kpis, KEY_COLUMNS).select(*KEY_COLUMNS, *FEATURE_COLUMNS)


def build_samples(files: DataFrame, utilization: DataFrame) -> DataFrame:
    """Build one row per aircraft-day that has both readings and KPIs.

    Each side is aggregated to that grain first, so the join has no hot keys and reuses the
    partitioning of the two aggregations.
    """
    return join_features(daily_means(files), current_kpis(utilization))


def compute_availability(files: DataFrame, utilization: DataFrame) -> DataFrame:
    """Return every aircraft-day in either source, with `has_sensor` and `has_kpis` flags."""
    source_keys = union_all(
        [
            parse_readings(files).select(*KEY_COLUMNS, F.lit(True).alias("is_reading")),
            filter_complete_kpis(utilization).select(
                *KEY_COLUMNS, F.lit(False).alias("is_reading")
            ),
        ]
    )
    is_reading = F.col("is_reading")
    return source_keys.groupBy(KEY_COLUMNS).agg(
        F.max(is_reading).alias("has_sensor"), F.max(~is_reading).alias("has_kpis")
    )
