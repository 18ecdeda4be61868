"""Queries for each feature's distribution and univariate predictive power."""

from pyspark.sql import DataFrame, SparkSession

from tailwatch.operators import distributions, reliability
from tailwatch.operators.events import aggregate_event_days
from tailwatch.plans.common import load_history, load_samples
from tailwatch.plans.labeling import FEATURE_JOIN_SQL, SUBSYSTEM_EVENTS_SQL
from tailwatch.plans.training import USABLE_ROWS_SQL
from tailwatch.sources.inputs import Inputs

_ONE_ROW_PER_FEATURE_SQL = "UNPIVOT (value FOR feature IN (sensor_avg, flighthours, flightcycles, delayedminutes))"


def feature_alarm_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each feature's best alarm threshold by balanced accuracy, as a baseline for the tree."""
    return distributions.find_alarm_thresholds(load_history(Inputs(spark, data_dir)))


FEATURE_ALARM_THRESHOLDS_SQL = f"""
SELECT DISTINCT ON (feature) *, (tp / (tp + fn) + tn / (tn + fp)) / 2 AS balanced_accuracy
FROM (
  SELECT feature, value AS threshold,
         count(*) FILTER (label = 1) OVER whole - count(*) FILTER (label = 1) OVER upto AS tp,
         count(*) FILTER (label = 0) OVER whole - count(*) FILTER (label = 0) OVER upto AS fp,
         count(*) FILTER (label = 1) OVER upto AS fn,
         count(*) FILTER (label = 0) OVER upto AS tn
  FROM ({USABLE_ROWS_SQL}) {_ONE_ROW_PER_FEATURE_SQL}
  WINDOW whole AS (PARTITION BY feature), upto AS (PARTITION BY feature ORDER BY value)
)
WHERE tp + fn > 0 AND tn + fp > 0
ORDER BY tp::HUGEINT * (tn + fp) + tn::HUGEINT * (tp + fn) DESC, threshold
"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's monthly population stability index against the labeled history."""
    inputs = Inputs(spark, data_dir)
    return distributions.compute_drift(load_history(inputs), load_samples(inputs))


FEATURE_DRIFT_SQL = f"""
WITH baseline AS (SELECT feature, value FROM ({USABLE_ROWS_SQL}) {_ONE_ROW_PER_FEATURE_SQL}),
deciles AS (
  SELECT feature, ranked,
         list_distinct([ranked[(k * len(ranked) + 9) // 10] FOR k IN range(1, 10)]) AS cuts
  FROM (SELECT feature, list(value ORDER BY value) AS ranked FROM baseline GROUP BY feature)
),
months AS (
  SELECT feature, date_trunc('month', timeid)::DATE AS month_start, list(value) AS seen
  FROM ({FEATURE_JOIN_SQL}) {_ONE_ROW_PER_FEATURE_SQL} GROUP BY ALL
),
bins AS (
  SELECT *, (len(cuts) + 1)::INT AS n_bins,
         unnest(['-inf'::DOUBLE] || list_sort(cuts)) AS low,
         unnest(list_sort(cuts) || ['inf'::DOUBLE]) AS high
  FROM deciles JOIN months USING (feature)
),
shares AS (
  SELECT feature, month_start, len(seen) AS n_samples, n_bins,
         (len([v FOR v IN seen IF v > low AND v <= high]) + 0.5) / (len(seen) + n_bins / 2) AS p,
         (len([v FOR v IN ranked IF v > low AND v <= high]) + 0.5) / (len(ranked) + n_bins / 2) AS q
  FROM bins
)
SELECT feature, month_start, n_samples, n_bins, sum((p - q) * ln(p / q)) AS psi
FROM shares GROUP BY ALL
"""


def feature_run_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature means by day offset in the two weeks before a navigation interruption."""
    inputs = Inputs(spark, data_dir)
    return reliability.feature_run_up(
        load_samples(inputs), aggregate_event_days(inputs.interruptions)
    )


FEATURE_RUN_UP_SQL = f"""
SELECT days_before::INT AS days_before, count(sensor_avg) AS n_pairs,
       avg(sensor_avg) AS sensor_avg, avg(flighthours) AS flighthours,
       avg(flightcycles) AS flightcycles, avg(delayedminutes) AS delayedminutes
FROM range(14) AS offsets (days_before)
LEFT JOIN (
  SELECT s.*, e.timeid - s.timeid AS days_before
  FROM ({FEATURE_JOIN_SQL}) s JOIN ({SUBSYSTEM_EVENTS_SQL}) e USING (aircraftid)
) USING (days_before)
GROUP BY ALL
"""


def approx_feature_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the boundaries of 32 equal-frequency bins for each feature."""
    return distributions.approximate_bins(load_history(Inputs(spark, data_dir)))


def approx_area_under_pr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the PR AUC of each raw feature when used alone as a risk score."""
    return distributions.approximate_pr_areas(load_history(Inputs(spark, data_dir)))
