"""Queries for each stage of building the labeled training table from the three sources."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tailwatch.jobs.corrections import CURRENT_KPIS, upsert_kpis
from tailwatch.jobs.refresh import refresh_training_table
from tailwatch.jobs.training_table import build_training_table, merge_into_history
from tailwatch.operators.events import aggregate_event_days, get_warning_days
from tailwatch.operators.label_audit import summarize_by_month
from tailwatch.operators.labels import label_same_day, label_sweep
from tailwatch.plans.common import (
    split_into_two_loads,
    load_labeled_samples,
    create_scratch_store,
    load_samples,
)
from tailwatch.plans.sensors import DAILY_SENSOR_AVG_SQL
from tailwatch.settings import KEY_COLUMNS
from tailwatch.sources.inputs import Inputs

# The initial load in `training_table_refresh` only includes records that arrived before this time.
FIRST_BUILD_CUTOFF = datetime(2024, 3, 1)

COMPLETE_KPIS_SQL = """
SELECT timeid, aircraftid, flighthours, flightcycles::DOUBLE AS flightcycles,
       delayedminutes::DOUBLE AS delayedminutes, loaded_at
FROM aircraft_utilization
WHERE isfinite(flighthours) AND flightcycles IS NOT NULL AND delayedminutes IS NOT NULL
"""


def utilization_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert two warehouse loads and return the latest stored KPIs for each aircraft-day."""
    store = create_scratch_store(spark, "kpis")
    for batch_df in split_into_two_loads(
        Inputs(spark, data_dir).utilization, "loaded_at"
    ):
        upsert_kpis(store, batch_df)
    return store.read(CURRENT_KPIS)


UTILIZATION_UPSERT_SQL = f"""
SELECT DISTINCT ON (timeid, aircraftid) * FROM ({COMPLETE_KPIS_SQL})
ORDER BY loaded_at DESC, flighthours, flightcycles, delayedminutes
"""


def subsystem_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate navigation subsystem interruptions by aircraft and day."""
    return aggregate_event_days(Inputs(spark, data_dir).interruptions)


DATED_REPORTS_SQL = """
SELECT *, starttime::DATE AS timeid, aircraftregistration AS aircraftid
FROM operation_interruptions
WHERE subsystem IS NOT NULL AND aircraftregistration IS NOT NULL AND starttime IS NOT NULL
"""

SUBSYSTEM_EVENTS_SQL = f"""
SELECT timeid, aircraftid, count(*) AS n_events, min(starttime) AS first_start
FROM ({DATED_REPORTS_SQL}) WHERE subsystem = '3453' GROUP BY ALL
"""


def feature_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four model features for each aircraft-day with both readings and KPIs."""
    return load_samples(Inputs(spark, data_dir))


FEATURE_JOIN_SQL = f"""
SELECT timeid, aircraftid, sensor_avg, flighthours, flightcycles, delayedminutes
FROM ({DAILY_SENSOR_AVG_SQL}) JOIN ({UTILIZATION_UPSERT_SQL}) USING (timeid, aircraftid)
"""


def same_day_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each sample by whether a navigation interruption started on the same day."""
    inputs = Inputs(spark, data_dir)
    return label_same_day(
        load_samples(inputs), aggregate_event_days(inputs.interruptions)
    )


SAME_DAY_LABEL_SQL = f"""
SELECT s.*, coalesce(e.n_events, 0) AS n_events, (e.n_events IS NOT NULL)::DOUBLE AS label
FROM ({FEATURE_JOIN_SQL}) s LEFT JOIN ({SUBSYSTEM_EVENTS_SQL}) e USING (timeid, aircraftid)
"""


def lookback_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six days before each navigation interruption, deduplicated by aircraft and day."""
    return get_warning_days(aggregate_event_days(Inputs(spark, data_dir).interruptions))


LOOKBACK_DAYS_SQL = f"""
SELECT event_day - back AS timeid, aircraftid, count(*) AS n_event_days,
       min(event_day) AS next_event_day
FROM (
  SELECT timeid AS event_day, aircraftid, unnest([1, 2, 3, 4, 5, 6]) AS back
  FROM ({SUBSYSTEM_EVENTS_SQL})
)
GROUP BY ALL
"""


def horizon_label_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days to the next navigation interruption and labels for four horizons per sample."""
    inputs = Inputs(spark, data_dir)
    return label_sweep(
        load_samples(inputs).select(KEY_COLUMNS),
        aggregate_event_days(inputs.interruptions),
    )


HORIZON_LABEL_SWEEP_SQL = f"""
SELECT s.timeid, s.aircraftid, min(e.timeid - s.timeid)::INT AS days_to_event,
       coalesce(days_to_event < 1, false)::DOUBLE AS label_1,
       coalesce(days_to_event < 3, false)::DOUBLE AS label_3,
       coalesce(days_to_event < 7, false)::DOUBLE AS label_7,
       coalesce(days_to_event < 14, false)::DOUBLE AS label_14
FROM ({FEATURE_JOIN_SQL}) s
LEFT JOIN ({SUBSYSTEM_EVENTS_SQL}) e ON e.aircraftid = s.aircraftid AND e.timeid >= s.timeid
GROUP BY s.timeid, s.aircraftid
"""


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the training table of features and seven-day labels per aircraft-day."""
    inputs = Inputs(spark, data_dir)
    store = create_scratch_store(spark, "training-table")
    return build_training_table(
        store, inputs.files, inputs.utilization, inputs.interruptions
    )


TRAINING_TABLE_SQL = f"""
SELECT s.*, (EXISTS (
  SELECT 1 FROM ({SUBSYSTEM_EVENTS_SQL}) e
  WHERE e.aircraftid = s.aircraftid AND e.timeid BETWEEN s.timeid AND s.timeid + 6
))::DOUBLE AS label
FROM ({FEATURE_JOIN_SQL}) s
"""


def training_table_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the training table in compatibility mode."""
    inputs = Inputs(spark, data_dir)
    store = create_scratch_store(spark, "training-table-compat")
    return build_training_table(
        store, inputs.files, inputs.utilization, inputs.interruptions, compat=True
    )


TRAINING_TABLE_COMPAT_SQL = f"""
WITH pairs AS (
  SELECT timeid, aircraftid, sensor_avg, flighthours, flightcycles, delayedminutes, interruption_id
  FROM ({DAILY_SENSOR_AVG_SQL})
  JOIN ({COMPLETE_KPIS_SQL}) USING (timeid, aircraftid)
  LEFT JOIN (FROM ({DATED_REPORTS_SQL}) WHERE subsystem = '3453') USING (timeid, aircraftid)
)
SELECT s.* EXCLUDE (interruption_id), (EXISTS (
  SELECT 1 FROM pairs e
  WHERE e.interruption_id IS NOT NULL AND e.aircraftid = s.aircraftid
    AND e.timeid BETWEEN s.timeid AND s.timeid + 6
))::DOUBLE AS label
FROM pairs s
"""


def training_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table as of a cutoff, merge later arrivals and flag the changed rows."""
    inputs = Inputs(spark, data_dir)
    store = create_scratch_store(spark, "refresh")
    source_dfs = inputs.files, inputs.utilization, inputs.interruptions
    refresh_training_table(store, *source_dfs, until=FIRST_BUILD_CUTOFF)
    return refresh_training_table(store, *source_dfs)


_TABLE_WITH_READING_COUNTS_SQL = f"""
SELECT t.*, m.n_readings
FROM ({TRAINING_TABLE_SQL}) t JOIN ({DAILY_SENSOR_AVG_SQL}) m USING (timeid, aircraftid)
"""

TRAINING_TABLE_REFRESH_SQL = f"""
WITH early_files AS (FROM sensor_files WHERE arrived_at < '{FIRST_BUILD_CUTOFF}'),
     early_loads AS (FROM aircraft_utilization WHERE loaded_at < '{FIRST_BUILD_CUTOFF}'),
     early_reports AS (FROM operation_interruptions WHERE recorded_at < '{FIRST_BUILD_CUTOFF}')
SELECT n.* EXCLUDE (n_readings),
       CASE WHEN o.label IS NULL THEN 'inserted'
            WHEN [n.n_readings, n.flighthours, n.flightcycles, n.delayedminutes, n.label]
               = [o.n_readings, o.flighthours, o.flightcycles, o.delayedminutes, o.label]
            THEN 'unchanged' ELSE 'updated' END AS change
FROM ({_TABLE_WITH_READING_COUNTS_SQL}) n
LEFT JOIN (
  WITH sensor_files AS (FROM early_files),
       aircraft_utilization AS (FROM early_loads),
       operation_interruptions AS (FROM early_reports)
  {_TABLE_WITH_READING_COUNTS_SQL}
) o USING (timeid, aircraftid)
"""


def labeled_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert newly labeled samples into the stored history and summarize the result by month."""
    inputs = Inputs(spark, data_dir)
    store = create_scratch_store(spark, "history")
    merge_into_history(store, inputs.labeled_days)
    return summarize_by_month(merge_into_history(store, load_labeled_samples(inputs)))


LABELED_HISTORY_MERGE_SQL = f"""
WITH fresh AS ({TRAINING_TABLE_SQL})
SELECT date_trunc('month', timeid)::DATE AS month_start, count(*) AS n_rows,
       count(DISTINCT (timeid, aircraftid)) AS n_aircraft_days,
       count(*) FILTER (label = 1) AS n_positive,
       avg(sensor_avg) FILTER (isfinite(sensor_avg)) AS sensor_mean
FROM (FROM fresh UNION ALL BY NAME FROM labeled_days ANTI JOIN fresh USING (timeid, aircraftid))
GROUP BY ALL
"""
