"""Baseline and challenger models trained on the same features, to benchmark the decision tree."""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailwatch.frames import run_concurrently, create_local_df, union_all
from tailwatch.functions.metrics import CONFUSION_COLUMNS, class_count_aggs
from tailwatch.models.binning import bucketize
from tailwatch.models.evaluation import compute_metrics
from tailwatch.models.fitting import Cells, cells_of
from tailwatch.models.logistic import fit_logistic
from tailwatch.models.scoring import score
from tailwatch.models.splits import train_test_split
from tailwatch.settings import TrainingConfig, TreeSettings

_LOGISTIC_SCHEMA = (
    "n_rows long, intercept double, coefficients array<double>, log_loss double"
)


def logistic_baseline(df: DataFrame) -> DataFrame:
    """Fit an unregularized, class-weighted logistic regression; return its parameters and log loss.

    With fewer than two classes there is no optimum, so every column except `n_rows` is null.
    """
    n_positive, n_negative = df.agg(*class_count_aggs()).first()
    model = (
        fit_logistic(df, n_positive, n_negative)
        if n_positive and n_negative
        else [None] * 3
    )
    return create_local_df(
        df.sparkSession, [(n_positive + n_negative, *model)], _LOGISTIC_SCHEMA
    )


def _score_with_forest(cells: Cells, df: DataFrame, n_trees: int) -> DataFrame:
    if not all(cells.class_sizes):
        return score(df, cells.fit_tree())
    # The trees differ only through per-node feature subsampling. Bootstrapping rows as well would
    # make the forest depend on how the data is partitioned.
    settings = TreeSettings()
    estimator = RandomForestClassifier(
        numTrees=n_trees,
        bootstrap=False,
        featureSubsetStrategy="sqrt",
        **cells.tree_parameters(settings),
    )
    forest = estimator.fit(cells.instances(settings.min_instances))
    probability = vector_to_array("probability")[1]
    scored_df = forest.transform(
        bucketize(df, cells.cuts).select("label", cells.feature_vector())
    )
    return scored_df.withColumns({"probability": probability, "raw_score": probability})


def evaluate_forest_challenger(
    df: DataFrame, n_trees: int = 20, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Return test metrics for a single tree and a random forest trained on the same split."""
    spark = df.sparkSession
    train_df, test_df = train_test_split(df, config)
    model_specs = [("tree", 1), ("ensemble", n_trees)]

    def count_classes_per_score(model_spec: tuple[str, int]) -> DataFrame:
        model_name, tree_count = model_spec
        if model_name == "tree":
            scored_df = score(test_df, cells.fit_tree())
        else:
            scored_df = _score_with_forest(cells, test_df, tree_count)
        # Scores depend only on bin indices, which bounds their cardinality.
        return (
            scored_df.groupBy("raw_score", "probability", "prediction")
            .agg(*class_count_aggs())
            .withColumns({"model": F.lit(model_name), "n_trees": F.lit(tree_count)})
        )

    with cells_of(train_df) as cells:
        counts_df = union_all(
            run_concurrently(spark, count_classes_per_score, model_specs)
        )
    return (
        compute_metrics(
            counts_df, create_local_df(spark, model_specs, "model string, n_trees int")
        )
        .withColumn("total_rows", df.agg(F.count("*")).scalar())
        .select(
            "model",
            "total_rows",
            "n_trees",
            *CONFUSION_COLUMNS,
            "weighted_f1",
            "area_under_pr",
        )
    )
