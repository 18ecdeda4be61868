"""Data quality queries for the inputs and labels."""

from pyspark.sql import DataFrame, SparkSession

from tailwatch.jobs.quarantine import validate_inputs
from tailwatch.operators import input_quality, kpis, label_audit, sensor_health
from tailwatch.operators.events import aggregate_event_days
from tailwatch.operators.features import compute_availability
from tailwatch.operators.readings import daily_means
from tailwatch.plans.common import create_scratch_store, load_samples
from tailwatch.plans.labeling import (
    COMPLETE_KPIS_SQL,
    DATED_REPORTS_SQL,
    FEATURE_JOIN_SQL,
    SUBSYSTEM_EVENTS_SQL,
    TRAINING_TABLE_COMPAT_SQL,
    TRAINING_TABLE_SQL,
    UTILIZATION_UPSERT_SQL,
)
from tailwatch.plans.sensors import (
    DAILY_SENSOR_AVG_SQL,
    NAMED_FILES_SQL,
    READINGS_SQL,
    SENSOR_LINES_SQL,
)
from tailwatch.plans.training import USABLE_ROWS_SQL
from tailwatch.sources.inputs import Inputs


def input_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input rows that would fail a strict build or distort a lenient one."""
    inputs = Inputs(spark, data_dir)
    input_dfs = (
        inputs.files,
        inputs.utilization,
        inputs.interruptions,
        inputs.labeled_days,
    )
    return validate_inputs(create_scratch_store(spark, "validation"), *input_dfs)


INPUT_VALIDATION_SQL = f"""
SELECT *, n_failed = 0 AS passed
FROM (
  SELECT 'bad_file_name', count(*), count(*) - count(aircraftid) FROM ({NAMED_FILES_SQL})
  UNION ALL
  SELECT 'no_content', count(*), count(*) FILTER (coalesce(content, '') = '') FROM sensor_files
  UNION ALL
  SELECT 'rejected_line', count(*), count(reason) FROM ({SENSOR_LINES_SQL})
  UNION ALL
  SELECT 'incomplete_kpi', count(*), count(*) - (SELECT count(*) FROM ({COMPLETE_KPIS_SQL}))
  FROM aircraft_utilization
  UNION ALL
  SELECT 'repeated_kpi_key', count(*), count(*) FILTER (n > 1)
  FROM (SELECT count(*) OVER (PARTITION BY timeid, aircraftid) AS n FROM aircraft_utilization)
  UNION ALL
  SELECT 'incomplete_event', count(*), count(*) - (SELECT count(*) FROM ({DATED_REPORTS_SQL}))
  FROM operation_interruptions
  UNION ALL
  SELECT 'unknown_aircraft', count(*), count(aircraftregistration) - count(aircraftid)
  FROM operation_interruptions
  LEFT JOIN (SELECT DISTINCT aircraftid FROM aircraft_utilization)
    ON aircraftid = aircraftregistration
  UNION ALL
  SELECT 'unusable_row', count(*), count(*) - (SELECT count(*) FROM ({USABLE_ROWS_SQL}))
  FROM labeled_days
) AS checks (check_name, n_checked, n_failed)
"""


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days with both sources, only readings or only KPIs per aircraft and month."""
    inputs = Inputs(spark, data_dir)
    return input_quality.source_coverage(
        compute_availability(inputs.files, inputs.utilization)
    )


KNOWN_DAYS_SQL = f"""
SELECT timeid, aircraftid, sensor_avg, flighthours, flightcycles, delayedminutes
FROM ({DAILY_SENSOR_AVG_SQL}) FULL JOIN ({UTILIZATION_UPSERT_SQL}) USING (timeid, aircraftid)
"""

SOURCE_COVERAGE_SQL = f"""
SELECT aircraftid, date_trunc('month', timeid)::DATE AS month_start,
       count(sensor_avg + flighthours) AS days_both,
       count(*) - count(flighthours) AS days_sensor_only,
       count(*) - count(sensor_avg) AS days_kpi_only,
       days_both / count(*) AS coverage
FROM ({KNOWN_DAYS_SQL}) GROUP BY 1, 2
"""


def source_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of arrival lag, in days, for each source."""
    inputs = Inputs(spark, data_dir)
    return input_quality.source_lateness(
        inputs.files, inputs.utilization, inputs.interruptions
    )


SOURCE_LATENESS_SQL = f"""
SELECT source, lag_days::INT AS lag_days, count(*) AS n_rows, max(share) AS cumulative_share
FROM (
  SELECT *, cume_dist() OVER (PARTITION BY source ORDER BY lag_days) AS share
  FROM (
    SELECT 'sensor', arrived_at::DATE - timeid FROM ({READINGS_SQL})
    UNION ALL
    SELECT 'kpi', loaded_at::DATE - timeid FROM aircraft_utilization
    UNION ALL
    SELECT 'interruption', recorded_at::DATE - starttime::DATE
    FROM operation_interruptions WHERE starttime IS NOT NULL
  ) AS lags (source, lag_days)
)
GROUP BY 1, 2
"""


def kpi_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find aircraft-days whose KPIs were corrected by a later warehouse load, with the deltas."""
    return kpis.kpi_corrections(Inputs(spark, data_dir).utilization)


KPI_CORRECTIONS_SQL = f"""
SELECT timeid, aircraftid, n_loads, f.loaded_at AS first_load, c.loaded_at AS last_load,
       c.flighthours - f.flighthours AS flighthours_change,
       c.flightcycles - f.flightcycles AS flightcycles_change,
       c.delayedminutes - f.delayedminutes AS delayedminutes_change
FROM ({UTILIZATION_UPSERT_SQL}) c
JOIN (
  SELECT DISTINCT ON (timeid, aircraftid) *,
         count(DISTINCT loaded_at) OVER (PARTITION BY timeid, aircraftid) AS n_loads
  FROM ({COMPLETE_KPIS_SQL}) ORDER BY loaded_at, flighthours, flightcycles, delayedminutes
) f USING (timeid, aircraftid)
WHERE flighthours_change <> 0 OR flightcycles_change <> 0 OR delayedminutes_change <> 0
"""


def sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which an aircraft flew but reported no sensor readings."""
    inputs = Inputs(spark, data_dir)
    return sensor_health.find_outages(
        daily_means(inputs.files), kpis.current_kpis(inputs.utilization)
    )


SENSOR_OUTAGES_SQL = f"""
SELECT aircraftid, min(timeid) AS first_day, max(timeid) AS last_day, count(*) AS n_days,
       sum(flighthours) AS flighthours
FROM (
  SELECT *, max(timeid) FILTER (sensor_avg IS NOT NULL)
              OVER (PARTITION BY aircraftid ORDER BY timeid) AS last_heard
  FROM ({KNOWN_DAYS_SQL}) WHERE flightcycles > 0
)
WHERE sensor_avg IS NULL GROUP BY aircraftid, last_heard
"""


def subsystem_label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the samples that each subsystem's interruptions would label as positive."""
    inputs = Inputs(spark, data_dir)
    return label_audit.subsystem_label_balance(
        load_samples(inputs), inputs.interruptions
    )


SUBSYSTEM_LABEL_BALANCE_SQL = f"""
WITH samples AS ({FEATURE_JOIN_SQL})
SELECT subsystem, count(DISTINCT (e.aircraftid, e.timeid)) AS n_event_days,
       (SELECT count(*) FROM samples) AS n_samples,
       count(DISTINCT (s.aircraftid, s.timeid)) FILTER (s.timeid IS NOT NULL) AS n_positive,
       n_positive / (SELECT nullif(count(*), 0) FROM samples) AS positive_share
FROM ({DATED_REPORTS_SQL}) e
LEFT JOIN samples s ON s.aircraftid = e.aircraftid AND e.timeid - s.timeid BETWEEN 0 AND 6
GROUP BY subsystem
"""


def unanchored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find navigation interruptions with no same-day sample and count the labels they affect."""
    inputs = Inputs(spark, data_dir)
    availability_df = compute_availability(inputs.files, inputs.utilization)
    return label_audit.unanchored_events(
        availability_df, aggregate_event_days(inputs.interruptions)
    )


UNANCHORED_EVENTS_SQL = f"""
SELECT e.timeid, e.aircraftid,
       CASE WHEN k.flighthours IS NOT NULL THEN 'sensor'
            WHEN k.sensor_avg IS NOT NULL THEN 'kpi' ELSE 'both' END AS missing,
       count(s.label) AS n_labelled, count(*) FILTER (s.label = 0) AS n_lost
FROM ({SUBSYSTEM_EVENTS_SQL}) e
LEFT JOIN ({KNOWN_DAYS_SQL}) k USING (timeid, aircraftid)
LEFT JOIN (SELECT DISTINCT timeid, aircraftid, label FROM ({TRAINING_TABLE_COMPAT_SQL})) s
  ON s.aircraftid = e.aircraftid AND e.timeid - s.timeid BETWEEN 1 AND 6
WHERE k.sensor_avg IS NULL OR k.flighthours IS NULL
GROUP BY ALL
"""


def compat_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly row and label counts between the default and compatibility modes."""
    inputs = Inputs(spark, data_dir)
    daily_means_df = daily_means(inputs.files)
    events_df = aggregate_event_days(inputs.interruptions)
    return label_audit.compat_differences(daily_means_df, inputs.utilization, events_df)


COMPAT_DIFFERENCES_SQL = f"""
SELECT date_trunc('month', timeid)::DATE AS month_start, count(*) AS n_rows,
       sum(t.label)::BIGINT AS n_positive, sum(copies)::BIGINT AS n_compat_rows,
       sum(copies * c.label)::BIGINT AS n_compat_positive,
       count(*) FILTER (t.label > c.label) AS n_labels_lost
FROM ({TRAINING_TABLE_SQL}) t
JOIN (
  SELECT timeid, aircraftid, label, count(*) AS copies
  FROM ({TRAINING_TABLE_COMPAT_SQL}) GROUP BY ALL
) c USING (timeid, aircraftid)
GROUP BY 1
"""


def label_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each label as final, still open, or positive only due to a late-arriving report."""
    inputs = Inputs(spark, data_dir)
    return label_audit.label_maturity(load_samples(inputs), inputs.interruptions)


LABEL_MATURITY_SQL = f"""
SELECT timeid, aircraftid, (known_at IS NOT NULL)::DOUBLE AS label, known_at,
       CASE WHEN known_at::DATE <= timeid + 6 THEN 'positive'
            WHEN known_at IS NOT NULL THEN 'late_positive'
            WHEN timeid + 6 <= (SELECT max(starttime)::DATE FROM operation_interruptions)
            THEN 'negative' ELSE 'open' END AS maturity
FROM (
  SELECT timeid, aircraftid, (
    SELECT min(recorded_at) FROM ({DATED_REPORTS_SQL}) e
    WHERE subsystem = '3453' AND e.aircraftid = s.aircraftid
      AND e.timeid - s.timeid BETWEEN 0 AND 6
  ) AS known_at
  FROM ({FEATURE_JOIN_SQL}) s
)
"""
