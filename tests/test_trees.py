"""Tests for tree fitting, scoring and persistence, validated against brute-force search and MLlib."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import functions as F

from tailwatch.errors import SchemaError
from tailwatch.models import evaluation
from tailwatch.models.binning import (
    MAX_BINS,
    compute_candidate_thresholds,
    compute_subset_thresholds,
)
from tailwatch.models.fitting import cells_of, fit_tree, fit_tree_nodes
from tailwatch.models.matrix import filter_usable_rows
from tailwatch.models.mllib_export import save_mllib_tree
from tailwatch.models.mllib_import import load_mllib_tree
from tailwatch.models.registry import (
    Model,
    get_current_model,
    load_model,
    save_model,
    tree_batches,
)
from tailwatch.models.scoring import score
from tailwatch.models.tree import Node, Tree
from tailwatch.models.tuning import fit_grid
from tailwatch.plans import scoring, training
from tailwatch.plans.common import load_samples
from tailwatch.settings import (
    FEATURE_COLUMNS,
    KEY_COLUMNS,
    TrainingConfig,
    TreeSettings,
)
from tests.datasets import make_deep_tree, make_leaf, make_separable_rows
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    parse_date,
    make_input_df,
)


def make_labeled_df(spark, pairs):
    """Build a labeled_days DataFrame from (sensor_avg, label) pairs."""
    rows = [
        (parse_date("2024-01-01"), "XY-AAA", sensor, 0, 0, 0, label)
        for sensor, label in pairs
    ]
    return make_input_df(spark, "labeled_days", rows)


@pytest.mark.parametrize("dataset", ["fleet", "awkward"])
def test_splits_minimize_impurity_and_node_counts_are_exact(request, dataset):
    train_df = filter_usable_rows(request.getfixturevalue(dataset).labeled_days)
    thresholds = compute_candidate_thresholds(train_df, FEATURE_COLUMNS)
    rows = train_df.collect()
    nodes = {node.node_no: node for node in fit_tree_nodes(train_df).collect()}
    class_counts = [sum(row.label == label for row in rows) for label in (0, 1)]

    def compute_class_weights(subset):
        return [
            Fraction(sum(row.label == c for row in subset), class_counts[c])
            for c in (0, 1)
        ]

    def compute_impurity(*subsets):
        return sum(
            w0 * w1 / (w0 + w1) for w0, w1 in map(compute_class_weights, subsets)
        )

    def split_rows(subset, name, threshold):
        return [r for r in subset if r[name] <= threshold], [
            r for r in subset if r[name] > threshold
        ]

    def check_subtree(node, subset, depth):
        w0, w1 = compute_class_weights(subset)
        assert (node.depth, node.n_rows) == (depth, len(subset))
        assert node.n_positive == sum(row.label for row in subset)
        assert (node.probability, node.prediction) == (
            pytest.approx(w1 / (w0 + w1)),
            w1 > w0,
        )
        if node.feature_no is not None:
            chosen_split = split_rows(
                subset, FEATURE_COLUMNS[node.feature_no], node.threshold
            )
            splits = [
                split_rows(subset, name, t)
                for name in FEATURE_COLUMNS
                for t in thresholds[name]
            ]
            valid_splits = [split for split in splits if min(map(len, split)) >= 14]
            assert depth < 4 and chosen_split in valid_splits
            assert compute_impurity(*chosen_split) == min(
                compute_impurity(*split) for split in valid_splits
            )
            check_subtree(nodes[node.left_no], chosen_split[0], depth + 1)
            check_subtree(nodes[node.right_no], chosen_split[1], depth + 1)

    assert len(nodes) > 1 and max(map(len, thresholds.values())) <= 31
    check_subtree(nodes[0], rows, 0)


def test_tree_is_shift_invariant_and_root_split_is_near_optimal(fleet):
    train_df = filter_usable_rows(fleet.labeled_days)
    train_pdf = train_df.toPandas()
    class_counts = np.array([(train_pdf.label == 0).sum(), train_pdf.label.sum()])

    def compute_gain(left_counts):
        child_weights = left_counts / class_counts, 1 - left_counts / class_counts
        return 0.5 - sum(
            weights.prod(axis=-1) / weights.sum(axis=-1) for weights in child_weights
        )

    def compute_gain_per_threshold(name):
        counts = train_pdf.groupby([name, "label"]).size().unstack(fill_value=0)
        return compute_gain(counts.cumsum().to_numpy()[:-1])

    baseline_nodes = fit_tree_nodes(train_df).drop("threshold").collect()
    left = baseline_nodes[baseline_nodes[0].left_no]
    best_gain = max(compute_gain_per_threshold(name).max() for name in FEATURE_COLUMNS)
    assert (
        compute_gain(np.array([left.n_rows - left.n_positive, left.n_positive]))
        >= 0.9 * best_gain
    )
    for offset in (1e5, 1e6):
        shifted_df = train_df.withColumn("sensor_avg", F.col("sensor_avg") + offset)
        assert fit_tree_nodes(shifted_df).drop("threshold").collect() == baseline_nodes


def test_min_instances_counts_duplicate_rows(spark):
    def count_nodes(n_positive):
        return len(
            fit_tree(
                make_labeled_df(spark, [(1, 0)] * 500 + [(2, 1)] * n_positive)
            ).nodes
        )

    assert (count_nodes(13), count_nodes(14)) == (1, 3)


@pytest.mark.parametrize("n_tasks", [1, 60], ids=["wide ranges", "narrow ranges"])
def test_thresholds_match_full_sort(spark, monkeypatch, n_tasks):
    monkeypatch.setattr(
        "tailwatch.models.binning.shuffle_partitions", lambda df: n_tasks
    )
    rng, n = np.random.default_rng(0), 3200
    features = {
        "smooth": rng.normal(size=n),
        "crowded": np.where(rng.random(n) < 0.4, 0.5, rng.random(n)),
        "just_few": np.where(np.arange(n) < MAX_BINS, np.arange(n), 0.0),
        "just_many": np.where(np.arange(n) <= MAX_BINS, np.arange(n), 0.0),
        "zeros": rng.choice([-0.0, 0.0], n),
    }

    def compute_expected(values):
        distinct, counts = np.unique(values, return_counts=True)
        bins = np.floor((counts.cumsum() - counts / 2) * MAX_BINS / max(len(values), 1))
        is_boundary = (np.diff(bins) > 0) | (len(distinct) <= MAX_BINS)
        return (distinct[:-1] / 2 + distinct[1:] / 2)[is_boundary].tolist()

    df = spark.createDataFrame(pa.table(features | {"id": np.arange(n)}))
    sizes = [n, 777, 20, 0]
    actual = compute_subset_thresholds(
        df, list(features), [F.col("id") < size for size in sizes]
    )
    assert actual == [
        {name: compute_expected(x[:size]) for name, x in features.items()}
        for size in sizes
    ]


def test_dominant_value_has_thresholds_on_both_sides(spark):
    values = [*range(40), *[50] * 5000, *range(60, 100)]
    thresholds = compute_candidate_thresholds(
        make_labeled_df(spark, [(value, 0) for value in values]), ["sensor_avg"]
    )
    assert thresholds == {"sensor_avg": [44.5, 55.0]}


@pytest.mark.parametrize(
    ("pairs", "probability"),
    [
        ([], 0.0),
        ([(1, 0), (2, 0)], 0.0),
        ([(1, 1)], 1.0),
        ([(1, 0)] * 49 + [(1, 1)] * 3, 0.5),
    ],
)
def test_unsplittable_data_produces_single_leaf(spark, pairs, probability):
    [root] = fit_tree(make_labeled_df(spark, pairs)).nodes
    assert (root.probability, root.prediction) == (probability, probability > 0.5)


def test_tree_is_independent_of_partitioning_and_column_order(fleet):
    df = filter_usable_rows(fleet.labeled_days)
    assert fit_tree(df) == fit_tree(df.repartition(7).select(df.columns[::-1]))


def test_pruned_tree_predictions_match_shallower_fit(fleet):
    df = filter_usable_rows(fleet.labeled_days)
    with cells_of(df) as cells:
        grid_trees = fit_grid(cells, TrainingConfig(min_instances=(14, 200)))
    for tree in grid_trees:
        refit_tree = fit_tree(df, tree.settings)
        assert_same_rows(
            *(
                score(df, t).select(*KEY_COLUMNS, "prediction")
                for t in (tree, refit_tree)
            )
        )


def test_scoring_supports_very_deep_trees(awkward):
    tree = Tree(tuple(make_deep_tree(1500)))
    for row in score(filter_usable_rows(awkward.labeled_days), tree).collect():
        node = tree.by_number[0]
        while not node.is_leaf:
            goes_left = row[FEATURE_COLUMNS[node.feature_no]] <= node.threshold
            node = tree.by_number[node.left_no if goes_left else node.right_no]
        assert (row.leaf_no, row.probability) == (node.node_no, node.probability)


def test_large_model_table_is_scored_in_batches(awkward, monkeypatch):
    df = filter_usable_rows(awkward.labeled_days)
    single_batch_df = evaluation.evaluate_stored_models(df, awkward.models)
    monkeypatch.setattr(
        evaluation, "tree_batches", lambda models: tree_batches(models, 5)
    )
    assert_same_rows(
        evaluation.evaluate_stored_models(df, awkward.models), single_batch_df
    )
    comparison_df = evaluation.compare_model_predictions(
        load_samples(awkward), awkward.models
    )
    assert_matches_sql(comparison_df, awkward.folder, scoring.MODEL_DISAGREEMENT_SQL)


def test_metrics_match_hand_computed_values(spark):
    split_nodes = Node(0, 0, 1.0, 1, 2, 1.0, 1.0), Node(2, 0, 2.0, 3, 4, 1.0, 1.0)
    tree = Tree(
        (*split_nodes, make_leaf(1, 8, 2), make_leaf(3, 4, 6), make_leaf(4, 1, 9))
    )
    df = make_labeled_df(
        spark, [(3, 1), (3, 1), (3, 0), (2, 1), (2, 0), (1, 1), *[(1, 0)] * 4]
    )
    result = evaluation.evaluate((df, {0: tree})).first()
    assert (result.tp, result.fp, result.fn, result.tn) == (3, 2, 1, 4)
    metrics = result.accuracy, result.recall, result.weighted_f1, result.area_under_pr
    assert metrics == pytest.approx((0.7, 0.75, 0.703030, 0.616667), abs=1e-6)


def test_imported_pipeline_matches_mllib_scores_and_metrics(spark, fleet, tmp_path):
    df = filter_usable_rows(fleet.labeled_days)
    assembler = VectorAssembler(inputCols=FEATURE_COLUMNS[::-1], outputCol="features")
    pipeline = Pipeline(stages=[assembler, DecisionTreeClassifier(seed=1)]).fit(df)
    pipeline.save(str(tmp_path / "model"))
    tree = load_mllib_tree(spark, str(tmp_path / "model"))
    mllib_df = pipeline.transform(df)

    assert_same_rows(
        score(df, tree).select(*KEY_COLUMNS, "probability", "prediction"),
        mllib_df.select(*KEY_COLUMNS, vector_to_array("probability")[1], "prediction"),
    )
    metrics = evaluation.evaluate((df, {0: tree})).first()
    pr_auc_params = {"metricName": "areaUnderPR", "numBins": 0}
    evaluators = {
        "accuracy": MulticlassClassificationEvaluator(metricName="accuracy"),
        "weighted_f1": MulticlassClassificationEvaluator(metricName="f1"),
        "recall": MulticlassClassificationEvaluator(
            metricName="recallByLabel", metricLabel=1.0
        ),
        "compat_area": BinaryClassificationEvaluator(**pr_auc_params),
        "area_under_pr": BinaryClassificationEvaluator(
            rawPredictionCol="probability", **pr_auc_params
        ),
    }
    for name, evaluator in evaluators.items():
        assert metrics[name] == pytest.approx(evaluator.evaluate(mllib_df), abs=1e-12)


def test_exported_tree_produces_same_scores_in_mllib(spark, fleet, tmp_path):
    df = filter_usable_rows(fleet.labeled_days)
    tree = get_current_model(fleet.models).tree
    save_mllib_tree(spark, tree, str(tmp_path / "model"))
    mllib_df = PipelineModel.load(str(tmp_path / "model")).transform(df)
    assert_same_rows(
        score(df, tree).select(*KEY_COLUMNS, "probability", "prediction"),
        mllib_df.select(*KEY_COLUMNS, vector_to_array("probability")[1], "prediction"),
    )


def test_imports_best_tree_from_cross_validator(spark, tmp_path):
    df = make_input_df(spark, "labeled_days", make_separable_rows())
    assembler = VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features")
    validator = CrossValidator(
        estimator=DecisionTreeClassifier(),
        estimatorParamMaps=[{}],
        evaluator=MulticlassClassificationEvaluator(),
        numFolds=2,
    )
    validator.fit(assembler.transform(df)).save(str(tmp_path / "model"))
    tree = load_mllib_tree(spark, str(tmp_path / "model"))
    assert score(df, tree).where("prediction <> label").isEmpty()

    assembler.save(str(tmp_path / "other"))
    with pytest.raises(SchemaError, match="no decision tree"):
        load_mllib_tree(spark, str(tmp_path / "other"))


def test_saved_model_preserves_nodes_settings_and_feature_order(store):
    tree = Tree(
        tuple(make_deep_tree(9)), tuple(FEATURE_COLUMNS[::-1]), TreeSettings(9, 1)
    )
    for model in (Model(5, tree), Model(2, tree.cut_back(3))):
        with store.commit() as commit:
            save_model(commit, model)
        assert load_model(store) == model


def test_model_roundtrip_preserves_predictions(spark, awkward):
    result_df = training.model_roundtrip(spark, awkward.folder)
    expected_df = filter_usable_rows(awkward.labeled_days).select(
        *KEY_COLUMNS, "label", F.lit(True)
    )
    assert_same_rows(result_df.select(*KEY_COLUMNS, "label", "agrees"), expected_df)
    assert all(
        row.prediction == (row.probability_after > 0.5) for row in result_df.collect()
    )
