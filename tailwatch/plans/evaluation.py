"""Queries that evaluate the stored models on the labeled history."""

from pyspark.sql import DataFrame, SparkSession

from tailwatch.functions.metrics import CONFUSION_COLUMNS
from tailwatch.models import evaluation
from tailwatch.models.registry import get_current_model
from tailwatch.models.scoring import score
from tailwatch.plans.common import load_history
from tailwatch.plans.training import USABLE_ROWS_SQL
from tailwatch.settings import KEY_COLUMNS
from tailwatch.sources.inputs import Inputs

LEAVES_SQL = """
WITH RECURSIVE node AS (SELECT model_id, unnest(nodes, recursive := true) FROM tree_models),
reach (model_id, node_no, lo, hi) AS (
  SELECT model_id, 0, [NULL, NULL, NULL, NULL]::DOUBLE[], [NULL, NULL, NULL, NULL]::DOUBLE[]
  FROM tree_models
  UNION ALL
  SELECT model_id, unnest([left_no, right_no]),
         unnest([lo, [if(i = feature_no + 1, greatest(lo[i], threshold), lo[i])
                      FOR i IN [1, 2, 3, 4]]]),
         unnest([[if(i = feature_no + 1, least(hi[i], threshold), hi[i])
                  FOR i IN [1, 2, 3, 4]], hi])
  FROM reach JOIN node USING (model_id, node_no) WHERE left_no IS NOT NULL
)
SELECT model_id, node_no AS leaf_no, lo, hi, weight_1 AS raw_score,
       weight_1 / (weight_0 + weight_1) AS probability, (weight_1 > weight_0)::DOUBLE AS prediction
FROM reach JOIN node USING (model_id, node_no) WHERE left_no IS NULL
"""

CURRENT_MODEL_ID_SQL = (
    "SELECT model_id FROM tree_models ORDER BY saved_at DESC, 1 DESC LIMIT 1"
)

CURRENT_LEAVES_SQL = (
    f"SELECT * FROM ({LEAVES_SQL}) WHERE model_id = ({CURRENT_MODEL_ID_SQL})"
)

REACHES_LEAF_SQL = """(
      sensor_avg > lo[1] AND sensor_avg <= hi[1] AND flighthours > lo[2] AND flighthours <= hi[2]
  AND flightcycles > lo[3] AND flightcycles <= hi[3]
  AND delayedminutes > lo[4] AND delayedminutes <= hi[4]
) IS NOT FALSE"""

_HISTORY_BY_MODEL_SQL = f"""
SELECT model_id, label, raw_score, probability, prediction
FROM ({USABLE_ROWS_SQL}) JOIN ({LEAVES_SQL}) ON {REACHES_LEAF_SQL}
"""

CONFUSION_MEASURES_SQL = """
count(*) FILTER (prediction = 1 AND label = 1) AS tp,
count(*) FILTER (prediction = 1 AND label = 0) AS fp,
count(*) FILTER (prediction = 0 AND label = 1) AS fn,
count(*) FILTER (prediction = 0 AND label = 0) AS tn,
avg((prediction = label)::DOUBLE) AS accuracy,
avg(prediction) FILTER (label = 1) AS recall,
avg(label) FILTER (prediction = 1) AS "precision"
"""


def batch_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current model's leaf, scores and prediction for each usable labeled row."""
    inputs = Inputs(spark, data_dir)
    scored_df = score(load_history(inputs), get_current_model(inputs.models).tree)
    return scored_df.select(
        *KEY_COLUMNS, "label", "leaf_no", "raw_score", "probability", "prediction"
    )


BATCH_PREDICTIONS_SQL = f"""
SELECT timeid, aircraftid, label, leaf_no, raw_score, probability, prediction
FROM ({USABLE_ROWS_SQL}) JOIN ({CURRENT_LEAVES_SQL}) ON {REACHES_LEAF_SQL}
"""


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, accuracy, recall, precision and weighted F1 per stored model."""
    inputs = Inputs(spark, data_dir)
    metrics_df = evaluation.evaluate_stored_models(load_history(inputs), inputs.models)
    return metrics_df.select(
        "model_id", *CONFUSION_COLUMNS, "accuracy", "recall", "precision", "weighted_f1"
    )


CLASSIFICATION_METRICS_SQL = f"""
SELECT *, ((tp + fn) * 2 * tp / greatest(2 * tp + fp + fn, 1)
         + (tn + fp) * 2 * tn / greatest(2 * tn + fp + fn, 1))
         / nullif(tp + fp + fn + tn, 0) AS weighted_f1
FROM (
  SELECT model_id, {CONFUSION_MEASURES_SQL}
  FROM tree_models LEFT JOIN ({_HISTORY_BY_MODEL_SQL}) USING (model_id) GROUP BY model_id
)
"""


def area_under_pr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact PR AUC of each stored model, ranking by probability and by raw score."""
    inputs = Inputs(spark, data_dir)
    metrics_df = evaluation.evaluate_stored_models(load_history(inputs), inputs.models)
    return metrics_df.select(
        "model_id", "n_rows", "n_positive", "area_under_pr", "compat_area"
    )


AREA_UNDER_PR_SQL = f"""
WITH points AS (
  SELECT model_id, ranking, score, sum(label) AS gained,
         sum(sum(label)) OVER upto AS hits, sum(count(*)) OVER upto AS alarms
  FROM ({_HISTORY_BY_MODEL_SQL}) UNPIVOT (score FOR ranking IN (probability, raw_score))
  GROUP BY model_id, ranking, score
  WINDOW upto AS (PARTITION BY model_id, ranking ORDER BY score DESC)
),
areas AS (
  SELECT model_id, ranking, max(alarms) AS alarms, max(hits) AS hits,
         sum(gained * (hits / alarms + earlier) / 2) / nullif(max(hits), 0) AS area
  FROM (
    SELECT *, lag(hits / alarms, 1, hits / alarms)
                OVER (PARTITION BY model_id, ranking ORDER BY score DESC) AS earlier
    FROM points
  )
  GROUP BY model_id, ranking
)
SELECT model_id, coalesce(max(alarms), 0)::BIGINT AS n_rows,
       coalesce(max(hits), 0)::BIGINT AS n_positive,
       max(area) FILTER (ranking = 'probability') AS area_under_pr,
       max(area) FILTER (ranking = 'raw_score') AS compat_area
FROM tree_models LEFT JOIN areas USING (model_id) GROUP BY model_id
"""


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's confusion counts, precision and recall at each threshold."""
    inputs = Inputs(spark, data_dir)
    return evaluation.pr_curve(
        load_history(inputs), get_current_model(inputs.models).tree
    )


PR_CURVE_SQL = f"""
WITH scored AS ({BATCH_PREDICTIONS_SQL})
SELECT (row_number() OVER (ORDER BY threshold DESC))::INT AS point_no, *,
       tp / nullif(tp + fp, 0) AS "precision", tp / nullif(tp + fn, 0) AS recall,
       fp / nullif(fp + tn, 0) AS false_alarm_rate
FROM (
  SELECT threshold,
         (SELECT count(*) FROM scored WHERE probability >= threshold AND label = 1) AS tp,
         (SELECT count(*) FROM scored WHERE probability >= threshold AND label = 0) AS fp,
         (SELECT count(*) FROM scored WHERE probability < threshold AND label = 1) AS fn,
         (SELECT count(*) FROM scored WHERE probability < threshold AND label = 0) AS tn
  FROM (SELECT DISTINCT probability AS threshold FROM scored)
)
"""


def leaf_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the feature bounds, row count and positive rate of each leaf in the current tree."""
    inputs = Inputs(spark, data_dir)
    return evaluation.leaf_report(
        load_history(inputs), get_current_model(inputs.models).tree
    )


LEAF_REPORT_SQL = f"""
SELECT leaf_no, lo AS lower_bounds, hi AS upper_bounds, probability, count(label) AS n_rows,
       count(*) FILTER (label = 1) AS n_positive, avg(label) AS positive_share
FROM ({CURRENT_LEAVES_SQL}) LEFT JOIN ({USABLE_ROWS_SQL}) ON {REACHES_LEAF_SQL}
GROUP BY ALL
"""
