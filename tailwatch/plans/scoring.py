"""Queries that score the latest data with the current model."""

from pyspark.sql import DataFrame, SparkSession

from tailwatch.jobs import scoring as jobs
from tailwatch.jobs.end_to_end import run_end_to_end
from tailwatch.models.evaluation import compare_model_predictions
from tailwatch.models.registry import get_current_model
from tailwatch.operators import requests
from tailwatch.plans.audits import KNOWN_DAYS_SQL
from tailwatch.plans.common import create_scratch_store, load_samples
from tailwatch.plans.evaluation import (
    CURRENT_LEAVES_SQL,
    CURRENT_MODEL_ID_SQL,
    LEAVES_SQL,
    REACHES_LEAF_SQL,
)
from tailwatch.plans.labeling import COMPLETE_KPIS_SQL, FEATURE_JOIN_SQL
from tailwatch.plans.sensors import READINGS_SQL
from tailwatch.sources.inputs import Inputs

PARSED_REQUESTS_SQL = r"""
SELECT DISTINCT request_id, trim(aircraftid, ' ') AS aircraftid,
       CASE WHEN regexp_full_match(request_date, ' *\d\d\d\d-\d\d?-\d\d? *')
             AND trim(request_date) >= '0001'
            THEN try_cast(trim(request_date) AS DATE) END AS timeid,
       requested_at
FROM scoring_requests
"""

_STATUS_SQL = """
CASE WHEN timeid IS NULL THEN 'invalid_date'
     WHEN sensor_avg IS NULL AND flighthours IS NULL THEN 'no_record'
     WHEN sensor_avg IS NULL THEN 'no_sensor_data'
     WHEN flighthours IS NULL THEN 'no_kpi_data' ELSE 'ok' END
"""


def point_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the features of each requested aircraft-day, with a status for missing data."""
    inputs = Inputs(spark, data_dir)
    return requests.get_request_features(
        inputs.requests, inputs.files, inputs.utilization
    )


POINT_LOOKUP_SQL = f"""
SELECT request_id, aircraftid, timeid, {_STATUS_SQL} AS status,
       sensor_avg, flighthours, flightcycles, delayedminutes
FROM ({PARSED_REQUESTS_SQL}) LEFT JOIN ({KNOWN_DAYS_SQL}) USING (timeid, aircraftid)
"""


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request with the current model, or report why it cannot be scored."""
    inputs = Inputs(spark, data_dir)
    model = get_current_model(inputs.models)
    return jobs.answer_requests(
        inputs.requests, inputs.files, inputs.utilization, model
    )


SCORE_REQUESTS_SQL = f"""
SELECT request_id, aircraftid, timeid, status, prediction,
       CASE prediction WHEN 1 THEN 'Unscheduled' WHEN 0 THEN 'No' END
         || ' maintenance predicted in the next 7 days for that flight.' AS verdict
FROM ({POINT_LOOKUP_SQL}) LEFT JOIN ({CURRENT_LEAVES_SQL}) ON status = 'ok' AND {REACHES_LEAF_SQL}
"""


def verdict_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features and the matching decision rule for each scorable request."""
    inputs = Inputs(spark, data_dir)
    features_df = requests.get_request_features(
        inputs.requests, inputs.files, inputs.utilization
    )
    return requests.explain_predictions(
        features_df, get_current_model(inputs.models).tree
    )


def raw_to_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled table, train a model on it, and score the requests with that model."""
    inputs = Inputs(spark, data_dir)
    tables = inputs.files, inputs.utilization, inputs.interruptions, inputs.requests
    return run_end_to_end(create_scratch_store(spark, "end-to-end"), *tables).drop(
        "verdict"
    )


def point_in_time_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request as of its request time and flag predictions changed by later data."""
    inputs = Inputs(spark, data_dir)
    tree = get_current_model(inputs.models).tree
    return requests.replay_requests(
        inputs.requests, inputs.files, inputs.utilization, tree
    )


POINT_IN_TIME_SCORES_SQL = f"""
WITH asked AS ({PARSED_REQUESTS_SQL}),
means AS (
  SELECT request_id, fsum(value) / count(*) AS sensor_avg
  FROM asked JOIN ({READINGS_SQL}) USING (timeid, aircraftid)
  WHERE arrived_at <= requested_at GROUP BY request_id
),
kpis AS (
  SELECT DISTINCT ON (request_id) request_id, flighthours, flightcycles, delayedminutes
  FROM asked JOIN ({COMPLETE_KPIS_SQL}) USING (timeid, aircraftid)
  WHERE loaded_at <= requested_at
  ORDER BY loaded_at DESC, flighthours, flightcycles, delayedminutes
),
seen AS (
  SELECT *, {_STATUS_SQL} AS status
  FROM asked LEFT JOIN means USING (request_id) LEFT JOIN kpis USING (request_id)
)
SELECT request_id, status, if(status = 'ok', sensor_avg, NULL) AS sensor_avg, prediction,
       final_prediction, prediction IS DISTINCT FROM final_prediction AS changed
FROM seen
LEFT JOIN ({CURRENT_LEAVES_SQL}) ON status = 'ok' AND {REACHES_LEAF_SQL}
JOIN (SELECT request_id, prediction AS final_prediction FROM ({SCORE_REQUESTS_SQL}))
  USING (request_id)
"""


def score_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every aircraft-day that has readings and KPIs, and store the results."""
    inputs = Inputs(spark, data_dir)
    model = get_current_model(inputs.models)
    return jobs.score_fleet(
        create_scratch_store(spark, "scores"), inputs.files, inputs.utilization, model
    )


SCORED_SAMPLES_SQL = f"""
SELECT * FROM ({FEATURE_JOIN_SQL}) JOIN ({CURRENT_LEAVES_SQL}) ON {REACHES_LEAF_SQL}
"""

SCORE_FLEET_SQL = f"""
SELECT timeid, aircraftid, model_id, leaf_no, probability, prediction FROM ({SCORED_SAMPLES_SQL})
"""


def model_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fleet predictions that differ between the current model and each other model."""
    inputs = Inputs(spark, data_dir)
    return compare_model_predictions(load_samples(inputs), inputs.models)


MODEL_DISAGREEMENT_SQL = f"""
WITH verdicts AS (
  SELECT model_id, timeid, aircraftid, prediction
  FROM ({FEATURE_JOIN_SQL}) JOIN ({LEAVES_SQL}) ON {REACHES_LEAF_SQL}
)
SELECT m.model_id,
       count(*) FILTER (c.prediction = 1 AND o.prediction = 1) AS both_alert,
       count(*) FILTER (c.prediction = 1 AND o.prediction = 0) AS only_current,
       count(*) FILTER (c.prediction = 0 AND o.prediction = 1) AS only_other,
       count(*) FILTER (c.prediction = 0 AND o.prediction = 0) AS neither_alert,
       count(DISTINCT aircraftid) FILTER (c.prediction <> o.prediction) AS n_aircraft_affected
FROM tree_models m
LEFT JOIN verdicts o USING (model_id)
LEFT JOIN (FROM verdicts WHERE model_id = ({CURRENT_MODEL_ID_SQL})) c USING (timeid, aircraftid)
WHERE m.model_id <> ({CURRENT_MODEL_ID_SQL})
GROUP BY m.model_id
"""
