"""Evaluate decision trees on labelled data.

A single pass counts the rows of each class in each leaf. All metrics are computed exactly from
those aggregates, without sorting or shuffling the input rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tailwatch.frames import create_local_df, union_all
from tailwatch.functions import metrics
from tailwatch.models.registry import get_current_model, tree_batches
from tailwatch.models.scoring import leaf_position, predict
from tailwatch.models.tree import Tree
from tailwatch.sources.scratch import materialize


def _build_leaves_df(spark: SparkSession, trees: Mapping[int, Tree]) -> DataFrame:
    return create_local_df(
        spark,
        [
            (
                model_id,
                position,
                node.node_no,
                node.weight_1,
                node.probability,
                node.prediction,
            )
            for model_id, tree in trees.items()
            for position, node in enumerate(tree.nodes)
            if node.is_leaf
        ],
        "model_id long, position int, leaf_no int,"
        " raw_score double, probability double, prediction double",
    )


def _explode_per_model(values: Mapping[int, Column], name: str) -> Column:
    """Return a generator expression that emits one row per model, with `model_id` and its value."""
    entries = [
        F.struct(F.lit(model_id).cast("long").alias("model_id"), value.alias(name))
        for model_id, value in values.items()
    ]
    return F.inline(F.array(*entries))


def count_classes_per_leaf(
    rows: DataFrame,
    trees: Mapping[int, Tree],
    by: Sequence[str] = (),
    only_if: Mapping[int, Column] | None = None,
) -> DataFrame:
    """Return the scores and class counts of each non-empty leaf, per `model_id` and `by` group.

    A model with an entry in `only_if` is applied only to the rows that match that condition.
    """
    positions = {model_id: leaf_position(tree) for model_id, tree in trees.items()}
    positions |= {
        model_id: F.when(condition, positions[model_id])
        for model_id, condition in (only_if or {}).items()
    }
    return (
        rows.select(*by, "label", _explode_per_model(positions, "position"))
        .groupBy(*by, "model_id", "position")
        .agg(*metrics.class_count_aggs())
        .join(_build_leaves_df(rows.sparkSession, trees), ["model_id", "position"])
        .drop("position")
    )


def pr_segment_precision(group_cols: Sequence[str], score: str) -> Column:
    """Return the mean precision of each score's PR curve segment, given class counts per score.

    Tied scores form a single segment, and the curve starts at the precision of its first point.
    """
    score_window = Window.partitionBy(*group_cols).orderBy(F.desc(score))
    tie_window = score_window.rangeBetween(Window.currentRow, Window.currentRow)
    true_positives = F.sum("n_positive")
    predicted_positives = F.sum(F.col("n_positive") + F.col("n_negative"))
    end_precision = F.try_divide(
        true_positives.over(score_window), predicted_positives.over(score_window)
    )
    start_precision = F.try_divide(
        true_positives.over(score_window) - true_positives.over(tie_window),
        predicted_positives.over(score_window) - predicted_positives.over(tie_window),
    )
    return (F.coalesce(start_precision, end_precision) + end_precision) / 2


def pr_auc(height: str) -> Column:
    """Aggregate a `pr_segment_precision` column into PR AUC; null if there are no positive rows."""
    return F.try_divide(F.sum(F.col("n_positive") * F.col(height)), F.sum("n_positive"))


def compute_metrics(counts_df: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Compute all metrics for each row of `groups_df`, including groups that have no counts.

    `counts_df` has the columns of `groups_df`, the three score columns and the class counts.
    `area_under_pr` ranks by probability and `compat_area` by raw score. Spark prunes any metrics
    that are not selected.
    """
    group_cols = groups_df.columns
    zero_counts_df = groups_df.withColumns(
        dict.fromkeys(["n_positive", "n_negative"], F.lit(0))
    )
    precision_exprs = {
        "height": pr_segment_precision(group_cols, "probability"),
        "raw_height": pr_segment_precision(group_cols, "raw_score"),
    }
    return (
        union_all([counts_df, zero_counts_df])
        .withColumns(precision_exprs)
        .groupBy(group_cols)
        .agg(
            F.sum(F.col("n_positive") + F.col("n_negative")).alias("n_rows"),
            F.sum("n_positive").alias("n_positive"),
            *metrics.confusion_count_aggs(),
            pr_auc("height").alias("area_under_pr"),
            pr_auc("raw_height").alias("compat_area"),
        )
        .select(
            "*",
            metrics.accuracy(),
            metrics.recall(),
            metrics.precision(),
            metrics.weighted_f1(),
            metrics.balanced_accuracy(),
        )
    )


def evaluate(*trials: tuple[DataFrame, Mapping[int, Tree]]) -> DataFrame:
    """Compute metrics per `model_id`. Each trial pairs a dataset with the trees to evaluate on it."""
    counts_df = union_all(count_classes_per_leaf(rows, trees) for rows, trees in trials)
    model_ids = [(model_id,) for _, trees in trials for model_id in trees]
    return compute_metrics(
        counts_df, create_local_df(counts_df.sparkSession, model_ids, "model_id long")
    )


def evaluate_on_subsets(
    rows: DataFrame, trials: Sequence[tuple[Tree, Column]]
) -> DataFrame:
    """Evaluate each tree on the rows matching its filter in one pass; `model_id` is its index."""
    trees, subset_filters = (dict(enumerate(items)) for items in zip(*trials))
    model_ids_df = create_local_df(rows.sparkSession, zip(trees), "model_id long")
    return compute_metrics(
        count_classes_per_leaf(rows, trees, only_if=subset_filters), model_ids_df
    )


def evaluate_stored_models(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Compute metrics for every model in a model table."""
    return evaluate(*[(rows, trees) for trees in tree_batches(models)])


def pr_curve(rows: DataFrame, tree: Tree) -> DataFrame:
    """Return the precision-recall curve, with each predicted probability as an inclusive threshold."""
    # The windows are small: at most one row per leaf.
    score_window = Window.partitionBy("model_id").orderBy(F.desc("probability"))
    below_threshold_window = score_window.rowsBetween(1, Window.unboundedFollowing)
    positives = F.sum("n_positive")
    negatives = F.sum("n_negative")
    return (
        count_classes_per_leaf(rows, {0: tree})
        .groupBy("model_id", "probability")
        .agg(positives.alias("n_positive"), negatives.alias("n_negative"))
        .select(
            F.row_number().over(score_window).alias("point_no"),
            F.col("probability").alias("threshold"),
            positives.over(score_window).alias("tp"),
            negatives.over(score_window).alias("fp"),
            F.zeroifnull(positives.over(below_threshold_window)).alias("fn"),
            F.zeroifnull(negatives.over(below_threshold_window)).alias("tn"),
        )
        .select("*", metrics.precision(), metrics.recall(), metrics.false_alarm_rate())
    )


def leaf_report(rows: DataFrame, tree: Tree) -> DataFrame:
    """Return each leaf's feature bounds, probability, row counts and positive rate."""
    rules_df = create_local_df(
        rows.sparkSession,
        [
            (node.node_no, lower, upper, node.probability)
            for node, _, lower, upper in tree.walk()
            if node.is_leaf
        ],
        "leaf_no int, lower_bounds array<double>, upper_bounds array<double>, probability double",
    )
    n_rows = F.col("n_positive") + F.col("n_negative")
    leaf_counts_df = count_classes_per_leaf(rows, {0: tree}).select(
        "leaf_no", n_rows.alias("n_rows"), "n_positive"
    )
    return (
        rules_df.join(leaf_counts_df, "leaf_no", "left")
        .fillna(0, ["n_rows", "n_positive"])
        .withColumn("positive_share", F.try_divide("n_positive", "n_rows"))
    )


def compare_model_predictions(samples_df: DataFrame, models: DataFrame) -> DataFrame:
    """Count where each other model's predictions agree and disagree with the current model's."""
    current_model = get_current_model(models)
    batches = list(tree_batches(models))
    scored_df = samples_df.withColumn("current", predict(current_model.tree) == 1)
    if len(batches) > 1:
        scored_df = materialize(scored_df)

    def predict_batch(trees: Mapping[int, Tree]) -> DataFrame:
        alerts = {model_id: predict(tree) == 1 for model_id, tree in trees.items()}
        return scored_df.select(
            "aircraftid", "current", _explode_per_model(alerts, "other")
        )

    current_alert = F.col("current")
    other_alert = F.col("other")
    conditions = {
        "both_alert": current_alert & other_alert,
        "only_current": current_alert & ~other_alert,
        "only_other": ~current_alert & other_alert,
        "neither_alert": ~current_alert & ~other_alert,
    }
    has_disagreement = F.col("only_current") + F.col("only_other") > 0
    return (
        union_all([*map(predict_batch, batches), models.select("model_id")])
        .where(F.col("model_id") != current_model.model_id)
        .groupBy("model_id", "aircraftid")
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ]
        )
        .groupBy("model_id")
        .agg(
            *[F.sum(name).alias(name) for name in conditions],
            F.count_if(has_disagreement).alias("n_aircraft_affected"),
        )
    )
