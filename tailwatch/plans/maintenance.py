"""Queries for maintenance planners and reliability engineers."""

from pyspark.sql import DataFrame, SparkSession

from tailwatch.operators import alerts, reliability
from tailwatch.operators.events import aggregate_event_days
from tailwatch.operators.kpis import current_kpis
from tailwatch.plans.common import load_scores
from tailwatch.plans.evaluation import CONFUSION_MEASURES_SQL
from tailwatch.plans.labeling import (
    DATED_REPORTS_SQL,
    SUBSYSTEM_EVENTS_SQL,
    TRAINING_TABLE_SQL,
    UTILIZATION_UPSERT_SQL,
)
from tailwatch.plans.scoring import SCORE_FLEET_SQL, SCORED_SAMPLES_SQL
from tailwatch.sources.inputs import Inputs


def top_risk_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten aircraft with the highest interruption probability for each day."""
    return alerts.build_watch_list(load_scores(Inputs(spark, data_dir)))


TOP_RISK_AIRCRAFT_SQL = f"""
SELECT timeid, (row_number() OVER (
         PARTITION BY timeid ORDER BY probability DESC, round(sensor_avg, 6) DESC, aircraftid
       ))::INT AS risk_rank, aircraftid, probability, prediction, sensor_avg
FROM ({SCORED_SAMPLES_SQL}) QUALIFY risk_rank <= 10
"""


def inspection_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule inspections from the daily alerts, at least seven days apart per aircraft."""
    return alerts.schedule_inspections(load_scores(Inputs(spark, data_dir)))


INSPECTION_SCHEDULE_SQL = f"""
WITH RECURSIVE alert AS (FROM ({SCORE_FLEET_SQL}) WHERE prediction = 1),
opened (aircraftid, inspection_no, opened_on) AS (
  SELECT aircraftid, 1, min(timeid) FROM alert GROUP BY aircraftid
  UNION ALL
  SELECT aircraftid, inspection_no + 1, min(timeid)
  FROM opened JOIN alert USING (aircraftid) WHERE timeid > opened_on + 6 GROUP BY ALL
)
SELECT aircraftid, inspection_no, opened_on, count(*) AS n_alerts
FROM opened JOIN alert USING (aircraftid) WHERE timeid - opened_on BETWEEN 0 AND 6 GROUP BY ALL
"""


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each aircraft's consecutive alerts into episodes, flagged as confirmed or not."""
    inputs = Inputs(spark, data_dir)
    return alerts.find_alert_episodes(
        load_scores(inputs), aggregate_event_days(inputs.interruptions)
    )


ALERT_EPISODES_SQL = f"""
WITH marked AS (
  SELECT *, (lag(prediction) OVER w = 1 AND timeid - lag(timeid) OVER w < 7) IS NOT TRUE AS opens
  FROM ({SCORE_FLEET_SQL}) WINDOW w AS (PARTITION BY aircraftid ORDER BY timeid)
),
runs AS (
  SELECT aircraftid, first_day, max(timeid) AS last_day, count(*) AS n_alerts,
         max(probability) AS peak_probability
  FROM (
    SELECT *, max(timeid) FILTER (opens) OVER (PARTITION BY aircraftid ORDER BY timeid) AS first_day
    FROM marked WHERE prediction = 1
  )
  GROUP BY ALL
)
SELECT *, EXISTS (
  SELECT 1 FROM ({SUBSYSTEM_EVENTS_SQL}) e
  WHERE e.aircraftid = runs.aircraftid AND e.timeid BETWEEN first_day AND last_day + 6
) AS confirmed
FROM runs
"""


def warning_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's alert outcome and lead time for each navigation interruption."""
    inputs = Inputs(spark, data_dir)
    return alerts.compute_lead_times(
        load_scores(inputs), aggregate_event_days(inputs.interruptions)
    )


WARNING_LEAD_TIMES_SQL = f"""
SELECT e.timeid, e.aircraftid, count(prediction) AS n_scored,
       count(*) FILTER (prediction = 1) AS n_alerts,
       (e.timeid - min(s.timeid) FILTER (prediction = 1))::INT AS lead_days,
       if(n_scored = 0, 'unscored', if(n_alerts = 0, 'missed', 'warned')) AS outcome
FROM ({SUBSYSTEM_EVENTS_SQL}) e
LEFT JOIN ({SCORE_FLEET_SQL}) s
  ON s.aircraftid = e.aircraftid AND e.timeid - s.timeid BETWEEN 0 AND 6
GROUP BY e.timeid, e.aircraftid
"""


def weekly_model_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the current model's predictions against subsequent interruptions, by week."""
    inputs = Inputs(spark, data_dir)
    return alerts.compute_weekly_metrics(load_scores(inputs), inputs.interruptions)


WEEKLY_MODEL_MONITOR_SQL = f"""
SELECT *, EXISTS (FROM operation_interruptions WHERE starttime::DATE >= week_start + 12) AS settled
FROM (
  SELECT date_trunc('week', timeid)::DATE AS week_start, {CONFUSION_MEASURES_SQL}
  FROM ({SCORE_FLEET_SQL}) JOIN ({TRAINING_TABLE_SQL}) USING (timeid, aircraftid) GROUP BY 1
)
"""


def risk_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed positive rate for each probability predicted by the current model."""
    inputs = Inputs(spark, data_dir)
    return alerts.compute_calibration(load_scores(inputs), inputs.interruptions)


RISK_CALIBRATION_SQL = f"""
SELECT probability, count(*) AS n_samples, sum(label)::BIGINT AS n_positive,
       sum(label) / count(*) AS observed_risk
FROM ({SCORE_FLEET_SQL}) JOIN ({TRAINING_TABLE_SQL}) USING (timeid, aircraftid)
WHERE timeid + 6 <= (SELECT max(starttime)::DATE FROM operation_interruptions)
GROUP BY probability
"""


def interruption_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each subsystem's monthly interruptions per 1,000 fleet flight hours and cycles."""
    inputs = Inputs(spark, data_dir)
    return reliability.interruption_rates(
        inputs.interruptions, current_kpis(inputs.utilization)
    )


INTERRUPTION_RATES_SQL = f"""
SELECT i.*, coalesce(hours, 0) AS fleet_hours, coalesce(cycles, 0) AS fleet_cycles,
       if(hours > 0, 1000 * n_interruptions / hours, NULL) AS per_1000_hours,
       if(cycles > 0, 1000 * n_interruptions / cycles, NULL) AS per_1000_cycles
FROM (
  SELECT date_trunc('month', starttime)::DATE AS month_start, subsystem,
         count(*) AS n_interruptions, count(DISTINCT aircraftregistration) AS n_aircraft
  FROM operation_interruptions WHERE starttime IS NOT NULL AND subsystem IS NOT NULL GROUP BY ALL
) i
LEFT JOIN (
  SELECT date_trunc('month', timeid)::DATE AS month_start, sum(flighthours) AS hours,
         sum(flightcycles) AS cycles
  FROM ({UTILIZATION_UPSERT_SQL}) GROUP BY ALL
) USING (month_start)
"""


def usage_between_interruptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days, hours and cycles between an aircraft's consecutive navigation interruptions."""
    inputs = Inputs(spark, data_dir)
    events_df = aggregate_event_days(inputs.interruptions)
    return reliability.compute_usage_between_events(
        events_df, current_kpis(inputs.utilization)
    )


USAGE_BETWEEN_INTERRUPTIONS_SQL = f"""
SELECT e.timeid, e.aircraftid, previous_day, (e.timeid - previous_day)::INT AS gap_days,
       count(k.timeid) AS n_kpi_days, coalesce(sum(flighthours), 0) AS flighthours,
       coalesce(sum(flightcycles), 0) AS flightcycles
FROM (
  SELECT *, lag(timeid) OVER (PARTITION BY aircraftid ORDER BY timeid) AS previous_day
  FROM ({SUBSYSTEM_EVENTS_SQL})
) e
LEFT JOIN ({UTILIZATION_UPSERT_SQL}) k
  ON k.aircraftid = e.aircraftid AND k.timeid <= e.timeid AND (k.timeid > previous_day) IS NOT FALSE
GROUP BY ALL
"""


def repeat_fault_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sequences of faults that recur within a week on the same aircraft and subsystem."""
    return reliability.find_recurring_faults(Inputs(spark, data_dir).interruptions)


REPEAT_FAULT_CHAINS_SQL = f"""
SELECT aircraftid, subsystem, first_day, max(timeid) AS last_day, count(DISTINCT timeid) AS n_days,
       count(*) AS n_interruptions
FROM (
  SELECT *, max(timeid) FILTER (n_recent = 0)
              OVER (PARTITION BY aircraftid, subsystem ORDER BY timeid) AS first_day
  FROM (
    SELECT *, count(*) OVER (
      PARTITION BY aircraftid, subsystem ORDER BY timeid
      RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
    ) AS n_recent
    FROM ({DATED_REPORTS_SQL})
  )
)
GROUP BY ALL HAVING n_days > 1
"""
