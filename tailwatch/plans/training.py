"""Queries that prepare training data, fit models and compare training approaches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailwatch.functions.metrics import CONFUSION_COLUMNS
from tailwatch.jobs import training as jobs
from tailwatch.models import challengers, experiments, matrix, splits
from tailwatch.models.fitting import fit_tree, fit_tree_nodes
from tailwatch.models.registry import Model, load_model, save_model
from tailwatch.models.scoring import score
from tailwatch.models.tuning import cross_validation_report
from tailwatch.operators.events import aggregate_event_days
from tailwatch.operators.labels import SWEEP_HORIZONS, label_sweep
from tailwatch.plans.common import (
    load_history,
    load_labeled_samples,
    create_scratch_store,
    load_samples,
)
from tailwatch.settings import KEY_COLUMNS
from tailwatch.sources.inputs import Inputs

_SPLIT_COUNTS = ["split", "total_rows", "total_positive", "n_rows", *CONFUSION_COLUMNS]
_CHOSEN_SETTINGS = ["max_depth", "min_instances"]

USABLE_ROWS_SQL = """
SELECT * FROM labeled_days
WHERE isfinite(sensor_avg) AND isfinite(flighthours) AND isfinite(flightcycles)
  AND isfinite(delayedminutes) AND label IN (0, 1)
"""


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid labelled rows with their ordered features and class weights."""
    return matrix.training_matrix(load_history(Inputs(spark, data_dir)))


TRAINING_MATRIX_SQL = f"""
SELECT timeid, aircraftid, [sensor_avg, flighthours, flightcycles, delayedminutes] AS features,
       label, count(*) OVER () / (2 * count(*) OVER (PARTITION BY label)) AS weight
FROM ({USABLE_ROWS_SQL})
"""


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count and balancing weight of each class."""
    return matrix.class_weights(load_history(Inputs(spark, data_dir)))


CLASS_WEIGHTS_SQL = f"""
SELECT label, count(*) AS n_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows,
       any_value(weight) AS weight, 0.5::DOUBLE AS compat_weight
FROM ({TRAINING_MATRIX_SQL}) GROUP BY label
"""


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled rows to a deterministic 80/20 train/test split with three training folds."""
    split_df = splits.assign_split(load_history(Inputs(spark, data_dir)))
    return split_df.select(*KEY_COLUMNS, "label", "split", "fold")


def split_by_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a deterministic 80/20 train/test split grouped by aircraft."""
    return splits.split_by_aircraft_id(load_history(Inputs(spark, data_dir)))


def decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-weighted tree on the full labelled history and return its nodes."""
    return fit_tree_nodes(load_history(Inputs(spark, data_dir)))


def cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three-fold cross-validation of nine hyperparameter combinations on the training set."""
    return cross_validation_report(load_history(Inputs(spark, data_dir)))


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune and save the class-weighted tree, and return its training and test metrics."""
    metrics_df = jobs.train_model(
        create_scratch_store(spark, "model"), Inputs(spark, data_dir).labeled_days
    )
    metric_columns = ["accuracy", "recall", "weighted_f1", "area_under_pr"]
    return metrics_df.select(*_SPLIT_COUNTS, *metric_columns, *_CHOSEN_SETTINGS)


def train_and_evaluate_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune and save a tree without class balancing, ranking rows by raw leaf weight."""
    store = create_scratch_store(spark, "model-compat")
    metrics_df = jobs.train_model(
        store, Inputs(spark, data_dir).labeled_days, compat=True
    )
    area_under_pr = F.col("compat_area").alias("area_under_pr")
    return metrics_df.select(
        *_SPLIT_COUNTS, "accuracy", area_under_pr, *_CHOSEN_SETTINGS
    )


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a tree's scores on the history before and after saving and reloading it."""
    history_df = load_history(Inputs(spark, data_dir))
    store = create_scratch_store(spark, "roundtrip")
    tree = fit_tree(history_df)
    with store.commit() as commit:
        save_model(commit, Model(commit.version, tree))
    before_df = score(history_df, tree).withColumnRenamed(
        "probability", "probability_before"
    )
    return score(before_df, load_model(store).tree).select(
        *KEY_COLUMNS,
        "label",
        "probability_before",
        F.col("probability").alias("probability_after"),
        "prediction",
        (F.col("probability") == F.col("probability_before")).alias("agrees"),
    )


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a class-weighted logistic regression baseline on the four features."""
    return challengers.logistic_baseline(load_history(Inputs(spark, data_dir)))


def tree_ensemble_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the single tree with a random forest on the same test set."""
    return challengers.evaluate_forest_challenger(load_history(Inputs(spark, data_dir)))


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each month with a tree trained only on earlier data."""
    return experiments.run_monthly_backtest(load_history(Inputs(spark, data_dir)))


def unseen_aircraft_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold predictions for each labelled row, with folds grouped by aircraft."""
    return experiments.cross_validate_by_aircraft(load_history(Inputs(spark, data_dir)))


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test metrics with each feature left out in turn."""
    return experiments.feature_ablation(load_history(Inputs(spark, data_dir)))


def horizon_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test metrics for trees with prediction horizons of 1, 3, 7 and 14 days."""
    inputs = Inputs(spark, data_dir)
    labeled_df = label_sweep(
        load_samples(inputs), aggregate_event_days(inputs.interruptions)
    )
    return experiments.horizon_models(labeled_df, SWEEP_HORIZONS)


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on the history; promote only if the candidate scores better on the latest period."""
    inputs = Inputs(spark, data_dir)
    decision_df = jobs.retrain_and_promote(
        create_scratch_store(spark, "serving"),
        inputs.labeled_days,
        load_labeled_samples(inputs),
        inputs.models,
    )
    return decision_df.drop("candidate_model_id")
