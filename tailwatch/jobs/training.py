"""Train, evaluate and save models, and promote a candidate only if it beats the serving model."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailwatch.frames import cached, create_local_df
from tailwatch.functions.metrics import CONFUSION_COLUMNS
from tailwatch.models.evaluation import (
    evaluate,
    count_classes_per_leaf,
    compute_metrics,
)
from tailwatch.models.matrix import is_usable, filter_usable_rows
from tailwatch.models.registry import (
    MODELS,
    Model,
    get_current_model,
    load_model,
    save_model,
)
from tailwatch.models.splits import assign_split, assign_split_by_row, train_test_split
from tailwatch.models.tree import Tree
from tailwatch.models.tuning import tune_tree
from tailwatch.settings import FEATURE_COLUMNS, HORIZON_DAYS, TrainingConfig
from tailwatch.sources.schemas import conform_to_schema
from tailwatch.sources.scratch import materialize
from tailwatch.sources.store import Commit, Store, Table

logger = logging.getLogger(__name__)

METRICS = Table("metrics")
PROMOTIONS = Table("promotions")

_PROMOTION_SCHEMA = (
    "current_model_id long, candidate_model_id long, n_rows long, n_positive long,"
    " current_f1 double, tp long, fp long, fn long, tn long, candidate_f1 double, promoted boolean"
)


def _compute_split_metrics(split_df: DataFrame, tree: Tree) -> DataFrame:
    split_names = create_local_df(
        split_df.sparkSession, [("train",), ("test",)], "split string"
    )
    return compute_metrics(
        count_classes_per_leaf(split_df, {0: tree}, by=["split"]), split_names
    ).withColumns(
        {
            "max_depth": F.lit(tree.settings.max_depth),
            "min_instances": F.lit(tree.settings.min_instances),
        }
    )


def train_model(
    store: Store,
    labeled_days: DataFrame,
    training: TrainingConfig = TrainingConfig(),
    compat: bool = False,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Tune a tree on the training split and save it with its train and test metrics.

    Returns the metrics. Unusable rows are excluded and counted in `n_unusable`. With `compat`,
    classes are not balanced and duplicate rows may land in both splits.
    `horizon_days` is the label horizon; it is saved with the model for use in verdict messages.

    The input is scanned twice: once for row counts, and once to cache the columns that all other
    passes need.
    """
    labeled_days = conform_to_schema(labeled_days, "labeled_days")
    usable_df = filter_usable_rows(labeled_days)
    row_counts = labeled_days.agg(
        F.count_if(is_usable()).alias("total_rows"),
        F.count_if(is_usable() & (F.col("label") == 1)).alias("total_positive"),
        F.count_if(~is_usable()).alias("n_unusable"),
    ).first()
    logger.info(
        "training on %d rows; %d are unusable",
        row_counts.total_rows,
        row_counts.n_unusable,
    )

    if compat:
        split_df = materialize(assign_split_by_row(usable_df, training))
    else:
        split_df = assign_split(usable_df, training)
    count_cols = {
        name: F.lit(count).cast("long") for name, count in row_counts.asDict().items()
    }
    features_df = split_df.select(*FEATURE_COLUMNS, "label", "split", "fold")

    with cached(features_df), store.commit() as commit:
        tree = tune_tree(
            features_df.where(F.col("split") == "train"), training, balanced=not compat
        )
        metrics_df = _compute_split_metrics(features_df, tree).withColumns(count_cols)
        if row_counts.total_rows == 0 and commit.has(MODELS):
            logger.warning("there are no usable rows, so the earlier model stays")
            return metrics_df
        save_model(commit, Model(commit.version, tree, horizon_days=horizon_days))
        commit.replace(METRICS, metrics_df)
    return commit.read(METRICS)


def ensure_serving_model(store: Store, models: DataFrame) -> None:
    """Save the current model in `models` as the serving model, if newer than any stored one."""
    incoming_model = get_current_model(models)
    with store.commit() as commit:
        if (
            not commit.has(MODELS)
            or incoming_model.saved_at > load_model(commit).saved_at
        ):
            save_model(commit, incoming_model)
        max_model_id = models.agg(F.max("model_id")).first()[0]
        commit.notes["last_model_id"] = max(
            max_model_id, commit.notes.get("last_model_id", 0)
        )


def promote_if_better(commit: Commit, tree: Tree, recent_df: DataFrame) -> DataFrame:
    """Promote `tree` if its weighted F1 on the labelled `recent_df` beats the serving model's.

    The decision is appended to the `promotions` table and returned.
    """
    serving = load_model(commit)
    commit.notes["last_model_id"] += 1
    # Guard against clock skew: the candidate's timestamp must never precede the serving model's.
    saved_at = max(datetime.now(), serving.saved_at)
    candidate = Model(
        commit.notes["last_model_id"], tree, saved_at, serving.horizon_days
    )

    evaluation_df = evaluate(
        (recent_df, {model.model_id: model.tree for model in (serving, candidate)})
    )
    metrics_df = evaluation_df.select(
        "model_id", "n_rows", "n_positive", *CONFUSION_COLUMNS, "weighted_f1"
    )
    metrics_by_model = {row.model_id: row for row in metrics_df.collect()}
    old = metrics_by_model[serving.model_id]
    new = metrics_by_model[candidate.model_id]
    promoted = new.n_rows > 0 and new.weighted_f1 > old.weighted_f1
    if promoted:
        save_model(commit, candidate)

    baseline_fields = (
        serving.model_id,
        candidate.model_id,
        new.n_rows,
        new.n_positive,
        old.weighted_f1,
    )
    result_fields = new.tp, new.fp, new.fn, new.tn, new.weighted_f1, promoted
    decision_df = create_local_df(
        commit.spark, [baseline_fields + result_fields], _PROMOTION_SCHEMA
    )
    commit.append(PROMOTIONS, decision_df)
    return decision_df


def retrain_and_promote(
    store: Store,
    history_df: DataFrame,
    recent_df: DataFrame,
    models: DataFrame,
    training: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Tune a candidate on `history_df` and promote it if it beats the serving model on `recent_df`.

    `models` is not modified. A serving model is committed before training starts, so the store
    still has one if the job fails at any later point.
    """
    ensure_serving_model(store, models)
    train_df, _ = train_test_split(
        filter_usable_rows(conform_to_schema(history_df, "labeled_days")), training
    )
    with cached(train_df.select(*FEATURE_COLUMNS, "label", "fold")) as features_df:
        tree = tune_tree(features_df, training)
    with store.commit() as commit:
        return promote_if_better(commit, tree, filter_usable_rows(recent_df))
