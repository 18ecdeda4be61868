"""Experiments that measure how well the model generalizes and its sensitivity to inputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailwatch.frames import cached, run_concurrently, create_local_df, union_all
from tailwatch.functions.days import month_start
from tailwatch.functions.metrics import CONFUSION_COLUMNS
from tailwatch.models.evaluation import evaluate, evaluate_on_subsets
from tailwatch.models.fitting import Cells, cells_of, cells_of_subsets, fit_tree
from tailwatch.models.scoring import score
from tailwatch.models.splits import fold_column, train_test_split
from tailwatch.settings import (
    FEATURE_COLUMNS,
    HORIZON_DAYS,
    KEY_COLUMNS,
    TrainingConfig,
)
from tailwatch.sources.scratch import materialize

_BACKTEST_SCHEMA = (
    "month_start date, n_train long, n_test long, n_positive long,"
    " tp long, fp long, fn long, tn long, weighted_f1 double"
)


def run_monthly_backtest(df: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Run a walk-forward backtest: evaluate each month after the first, training on earlier data.

    Training data ends `horizon_days` before the test month to prevent label leakage. A month with
    no training rows gets null metrics.
    """
    spark = df.sparkSession
    with cached(df.select("timeid", *FEATURE_COLUMNS, "label")) as df:
        month_rows = df.select(month_start("timeid")).distinct().collect()
        months = sorted(row.month_start for row in month_rows)[1:]
        if not months:
            return create_local_df(spark, [], _BACKTEST_SCHEMA)
        day = F.col("timeid")
        month_starts = [F.lit(month.isoformat()).cast("date") for month in months]
        with cells_of_subsets(
            df, [day <= F.date_sub(start, horizon_days) for start in month_starts]
        ) as train_sets:
            trees = run_concurrently(spark, Cells.fit_tree, train_sets)
        trials = [
            (tree, day.between(start, F.last_day(start)))
            for tree, start in zip(trees, month_starts)
        ]
        metric_cols = (
            "model_id",
            "n_rows",
            "n_positive",
            *CONFUSION_COLUMNS,
            "weighted_f1",
        )
        metric_rows = sorted(
            evaluate_on_subsets(df, trials).select(*metric_cols).collect()
        )
    report_rows = []
    for month, train_set, (_, n_test, n_positive, *metric_values) in zip(
        months, train_sets, metric_rows
    ):
        n_train = sum(train_set.class_sizes)
        metric_values = metric_values if n_train else [None] * len(metric_values)
        report_rows.append((month, n_train, n_test, n_positive, *metric_values))
    return create_local_df(spark, report_rows, _BACKTEST_SCHEMA)


def cross_validate_by_aircraft(
    df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Return out-of-fold predictions with folds grouped by aircraft; null without training data."""
    folds_df = df.withColumn("fold", fold_column(["aircraftid"], config))
    fold = F.col("fold")
    with cells_of_subsets(
        folds_df, [fold != fold_idx for fold_idx in range(config.folds)]
    ) as train_sets:
        trees = run_concurrently(df.sparkSession, Cells.fit_tree, train_sets)
    scored_df = union_all(
        score(
            folds_df.where(fold == fold_idx),
            tree,
            only_if=F.lit(train_sets[fold_idx].n_cells > 0),
        )
        for fold_idx, tree in enumerate(trees)
    )
    return scored_df.select(*KEY_COLUMNS, "label", "fold", "probability", "prediction")


def feature_ablation(
    df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Return test metrics for a tree trained on all features and with each one left out in turn."""
    spark = df.sparkSession
    train_df, test_df = train_test_split(df, config)
    ablated_features = ["none", *FEATURE_COLUMNS]
    with cells_of(train_df) as cells:
        trees = run_concurrently(
            spark, lambda feature: cells.without(feature).fit_tree(), ablated_features
        )
    return evaluate((test_df, dict(enumerate(trees)))).select(
        F.lit(ablated_features)[F.col("model_id")].alias("left_out"),
        df.agg(F.count("*")).scalar().alias("total_rows"),
        *CONFUSION_COLUMNS,
        "balanced_accuracy",
    )


def horizon_models(
    labeled_df: DataFrame,
    horizons: Sequence[int],
    config: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Return test metrics for one tree per prediction horizon, all on the same train/test split.

    `labeled_df` must contain the features and a `label_<h>` column for each horizon.
    """
    materialized_df = materialize(labeled_df)

    def fit_for_horizon(horizon: int) -> tuple:
        train_df, test_df = train_test_split(
            materialized_df.withColumn("label", F.col(f"label_{horizon}")), config
        )
        return test_df, {horizon: fit_tree(train_df)}

    totals = [
        F.struct(
            F.lit(horizon).alias("horizon_days"),
            F.count("*").alias("total_rows"),
            F.count_if(F.col(f"label_{horizon}") == 1).alias("total_positive"),
        )
        for horizon in horizons
    ]
    metrics_df = evaluate(
        *run_concurrently(materialized_df.sparkSession, fit_for_horizon, horizons)
    ).select(
        F.col("model_id").cast("int").alias("horizon_days"),
        F.col("n_rows").alias("n_test"),
        *CONFUSION_COLUMNS,
        "weighted_f1",
        "area_under_pr",
    )
    return (
        materialized_df.agg(F.array(*totals).alias("totals"))
        .select(F.inline("totals"))
        .join(metrics_df, "horizon_days")
    )
