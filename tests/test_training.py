"""Tests for splits, tuning, promotion and experiments, using holdout metrics and recomputed counts."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tailwatch.errors import SchemaError
from tailwatch.jobs.end_to_end import run_end_to_end
from tailwatch.jobs.training import METRICS, retrain_and_promote, train_model
from tailwatch.models import challengers, experiments
from tailwatch.models.evaluation import evaluate
from tailwatch.models.fitting import fit_tree
from tailwatch.models.matrix import filter_usable_rows
from tailwatch.models.registry import load_model
from tailwatch.models.splits import assign_split, assign_split_by_row, train_test_split
from tailwatch.plans import training
from tailwatch.plans.labeling import TRAINING_TABLE_SQL
from tailwatch.plans.scoring import SCORE_REQUESTS_SQL
from tailwatch.settings import (
    FEATURE_COLUMNS,
    KEY_COLUMNS,
    TrainingConfig,
    TreeSettings,
)
from tailwatch.sources.store import Store
from tests.datasets import STUMP, make_model_row, make_separable_rows
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_same_rows,
    parse_date,
    make_input_df,
    to_sorted_tuples,
)

# A single hyperparameter combination and two folds, for tests that do not cover tuning.
FAST_TRAINING_CONFIG = TrainingConfig(folds=2, max_depths=(4,), min_instances=(14,))


def mean_recall(row) -> float:
    return (row.tp / (row.tp + row.fn) + row.tn / (row.tn + row.fp)) / 2


def macro_recall(rows) -> float:
    return np.mean(
        [np.mean([r.prediction == c for r in rows if r.label == c]) for c in (0, 1)]
    )


@pytest.fixture(scope="module")
def history(fleet):
    return filter_usable_rows(fleet.labeled_days)


@pytest.fixture(scope="module")
def planted(spark):
    return make_input_df(spark, "labeled_days", make_separable_rows())


def test_split_and_fold_sizes_match_configured_ratios(spark, fleet):
    rows = (
        training.train_test_split(spark, fleet.folder)
        .dropDuplicates(KEY_COLUMNS)
        .collect()
    )
    by_label = [[r for r in rows if r.label == label] for label in (0, 1)]
    by_month = [
        [r for r in rows if r.timeid.month == month] for month in (8, 9, 10, 11)
    ]
    for group in (rows, *by_label, *by_month):
        assert abs(np.mean([r.split == "train" for r in group]) - 0.8) < 2 / math.sqrt(
            len(group)
        )
    fold_sizes = Counter(r.fold for r in rows if r.split == "train")
    assert set(fold_sizes) == {0, 1, 2} and {
        r.fold for r in rows if r.split == "test"
    } == {None}
    assert all(
        abs(n / fold_sizes.total() - 1 / 3) < 3 / math.sqrt(len(rows))
        for n in fold_sizes.values()
    )


def test_split_depends_only_on_seed_and_aircraft_day(history):
    def get_assignments(df, seed=42):
        return set(
            to_sorted_tuples(
                assign_split(df, TrainingConfig(seed)).select(
                    *KEY_COLUMNS, "split", "fold"
                )
            )
        )

    all_assignments = get_assignments(history)
    assert len(all_assignments) == history.select(KEY_COLUMNS).distinct().count()
    assert get_assignments(history.where("label = 1").repartition(5)) < all_assignments
    assert get_assignments(history, seed=7) != all_assignments


def test_split_by_aircraft_assigns_each_aircraft_to_one_split(spark, fleet, history):
    splits_df = training.split_by_aircraft(spark, fleet.folder)
    expected_df = history.groupBy("aircraftid").agg(
        F.count("*"), F.sum("label").cast("long")
    )
    assert_same_rows(splits_df.drop("split"), expected_df)
    is_train = [row.split == "train" for row in splits_df.collect()]
    assert abs(np.mean(is_train) - 0.8) < 2 / math.sqrt(len(is_train))


def test_split_by_row_assigns_duplicates_independently(spark):
    duplicates_df = make_input_df(
        spark, "labeled_days", make_separable_rows()[:1] * 2500
    )
    assigned_df = assign_split_by_row(duplicates_df)
    assert assigned_df.count() == 2500
    assert assigned_df.where("split = 'train'").count() == pytest.approx(2000, abs=100)
    assert_same_rows(assign_split_by_row(duplicates_df.repartition(4)), assigned_df)


def test_cross_validation_scores_match_independent_fits(spark, fleet, history):
    trials = training.cross_validation(spark, fleet.folder).collect()
    best = min(trials, key=lambda t: (-t.mean_f1, t.max_depth, t.min_instances))
    assert (
        len(trials) == 9
        and [t for t in trials if t.is_best] == [best]
        and best.mean_f1 > 0.78
    )

    train_df, _ = train_test_split(history)
    [trial] = [t for t in trials if (t.max_depth, t.min_instances) == (3, 17)]
    for fold, reported_f1 in enumerate(trial.fold_f1):
        tree = fit_tree(train_df.where(f"fold <> {fold}"), TreeSettings(3, 17))
        assert (
            evaluate((train_df.where(f"fold = {fold}"), {0: tree})).first().weighted_f1
            == reported_f1
        )


def test_training_fits_separable_data_without_test_set_leakage(spark, store, planted):
    invalid_df = make_input_df(
        spark,
        "labeled_days",
        [(parse_date("2024-01-01"), "AC-0", math.nan, 1, 1, 1, 1)],
    )
    metrics = train_model(store, planted.unionByName(invalid_df)).collect()
    assert {(r.accuracy, r.max_depth, r.min_instances) for r in metrics} == {
        (1.0, 2, 14)
    }
    assert {(r.total_rows, r.total_positive, r.n_unusable) for r in metrics} == {
        (2000, 300, 1)
    }
    tree = load_model(store).tree

    corrupted_columns = {
        name: F.when(F.col("split") == "test", 1 - F.col(name)).otherwise(F.col(name))
        for name in ("label", *FEATURE_COLUMNS)
    }
    train_model(store, assign_split(planted).withColumns(corrupted_columns))
    assert load_model(store).tree == tree


def test_failed_or_empty_run_keeps_previous_model(store, planted, stop_at_commit):
    train_model(store, planted, FAST_TRAINING_CONFIG)
    previous_model = load_model(store)
    stop_at_commit()
    with pytest.raises(SimulatedCrash):
        train_model(store, planted.where("label = 0"), FAST_TRAINING_CONFIG)
    with pytest.raises(SchemaError):
        train_model(store, planted.drop("flighthours"), FAST_TRAINING_CONFIG)
    train_model(store, planted.limit(0), FAST_TRAINING_CONFIG)
    assert load_model(store) == previous_model


def test_tuned_tree_meets_recall_threshold_on_test_set(spark, fleet):
    test, train = sorted(training.train_and_evaluate(spark, fleet.folder).collect())
    assert test.n_rows + train.n_rows == test.total_rows
    assert test.tp + test.fn + train.tp + train.fn == test.total_positive
    assert mean_recall(test) > 0.68


def test_unweighted_tree_beats_majority_class_baseline(spark, fleet):
    test, train = sorted(
        training.train_and_evaluate_compat(spark, fleet.folder).collect()
    )
    assert test.n_rows + train.n_rows == test.total_rows
    assert abs(train.n_rows / test.total_rows - 0.8) < 2 / math.sqrt(test.total_rows)
    assert test.accuracy > (test.tn + test.fp) / test.n_rows


def test_candidate_is_promoted_only_if_f1_improves(
    spark, store, planted, stop_at_commit
):
    models_df = make_input_df(
        spark, "tree_models", [make_model_row(4, "2023-01-01", STUMP)]
    )
    stop_at_commit(2)
    with pytest.raises(SimulatedCrash):
        retrain_and_promote(store, planted, planted, models_df, FAST_TRAINING_CONFIG)
    assert load_model(store).model_id == 4

    improved = retrain_and_promote(
        store, planted, planted, models_df, FAST_TRAINING_CONFIG
    ).first()
    assert improved.promoted and improved.current_f1 < improved.candidate_f1 == 1.0
    tied = retrain_and_promote(
        store, planted, planted, models_df, FAST_TRAINING_CONFIG
    ).first()
    assert not tied.promoted
    assert tied.current_model_id == load_model(store).model_id == 5


def test_candidate_generalizes_to_new_period(spark, fleet):
    [decision] = training.retrain_and_promote(spark, fleet.folder).collect()
    assert (
        decision.tp + decision.fn == decision.n_positive
        and mean_recall(decision) > 0.68
    )
    assert decision.promoted == (decision.candidate_f1 > decision.current_f1)


def test_resumed_run_matches_uninterrupted_run(
    spark, store, fleet, tmp_path, stop_at_commit
):
    tables = fleet.files, fleet.utilization, fleet.interruptions, fleet.requests
    uninterrupted_df = run_end_to_end(
        Store(spark, str(tmp_path / "unbroken")), *tables, training=FAST_TRAINING_CONFIG
    )
    assert_matches_sql(
        uninterrupted_df.select(
            "request_id", "aircraftid", "timeid", "status", "label"
        ),
        fleet.folder,
        f"""SELECT request_id, aircraftid, timeid, status, label FROM ({SCORE_REQUESTS_SQL})
            LEFT JOIN ({TRAINING_TABLE_SQL}) USING (timeid, aircraftid)""",
    )
    assert (
        macro_recall(
            uninterrupted_df.where("status = 'ok'")
            .dropDuplicates(KEY_COLUMNS)
            .collect()
        )
        > 0.68
    )

    for _ in range(2):
        stop_at_commit(2)
        with pytest.raises(SimulatedCrash):
            run_end_to_end(store, *tables, training=FAST_TRAINING_CONFIG)
    assert to_sorted_tuples(
        run_end_to_end(store, *tables, training=FAST_TRAINING_CONFIG)
    ) == to_sorted_tuples(uninterrupted_df)
    assert store.version() == 3 and store.read(METRICS).count() == 2


def weighted_loss(data, beta) -> float:
    x, y = data[:, :-1], data[:, -1]
    weight = np.where(y == 1, 0.5 / y.sum(), 0.5 / (1 - y).sum())
    return weight @ np.logaddexp(0, (1 - 2 * y) * (x @ beta))


def fit_reference_coefficients(data, *masks):
    """Fit class-weighted logistic regression by Newton's method on [1, *features, label] rows, zeroing masked cells."""
    x, y = data[:, :-1].copy(), data[:, -1]
    for mask in masks:
        x[mask] = 0
    weight = np.where(y == 1, 0.5 / y.sum(), 0.5 / (1 - y).sum())
    beta = np.zeros(5)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ beta))
        beta -= np.linalg.lstsq(
            x.T * (weight * p * (1 - p)) @ x, x.T @ (weight * (p - y))
        )[0]
    return beta


def logistic_loss(df, data) -> float:
    [model] = challengers.logistic_baseline(df).collect()
    expected_loss = weighted_loss(data, [model.intercept, *model.coefficients])
    assert model.n_rows == len(data) and model.log_loss == pytest.approx(
        expected_loss, abs=1e-12
    )
    return model.log_loss


@pytest.mark.parametrize("dataset", ["fleet", "awkward"])
def test_logistic_regression_converges_to_minimum_loss(request, dataset):
    df = filter_usable_rows(request.getfixturevalue(dataset).labeled_days)
    data = np.array(df.select(F.lit(1.0), *FEATURE_COLUMNS, "label").collect())
    min_loss = weighted_loss(data, fit_reference_coefficients(data))
    assert logistic_loss(df, data) == pytest.approx(min_loss, abs=1e-9)


@pytest.mark.parametrize(("sensor", "label"), [(1e12, 1), (1e15, 1), (1e12, 0)])
def test_logistic_regression_converges_with_outlier(spark, history, sensor, label):
    outlier_df = make_input_df(
        spark,
        "labeled_days",
        [(parse_date("2024-01-01"), "XY-AAA", sensor, 1, 1, 0, label)],
    )
    df = history.unionByName(outlier_df)
    data = np.array(df.select(F.lit(1.0), *FEATURE_COLUMNS, "label").collect())
    # A positive outlier is predicted perfectly and adds no loss. A negative outlier rules out a
    # positive sensor coefficient, and adds no loss when that coefficient is just below zero.
    beta = (
        fit_reference_coefficients(data, -1)
        if label
        else fit_reference_coefficients(data, -1, np.s_[:, 1])
    )
    beta[1] = beta[1] if label else -40 / sensor
    assert logistic_loss(df, data) == pytest.approx(weighted_loss(data, beta), abs=1e-9)


def test_training_scans_input_twice(spark, store, planted):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    train_model(store, planted.mapInArrow(count_rows, planted.schema))
    assert rows_read.value == 2 * 2000


def test_backtest_excludes_training_rows_within_label_horizon_of_test_month(spark):
    def make_rows(date, high_is_positive, n_copies):
        pairs = [(10, 1 - high_is_positive), (90, high_is_positive)] * n_copies
        return [
            (parse_date(date), "XY-AAA", sensor, 0, 0, 0, label)
            for sensor, label in pairs
        ]

    # If either later day leaked into training, its rows would outnumber the earlier ones and
    # the test month would be predicted correctly.
    rows = (
        make_rows("2024-01-25", 1, 20)
        + make_rows("2024-01-26", 0, 100)
        + make_rows("2024-02-01", 0, 50)
    )
    [month] = to_sorted_tuples(
        experiments.run_monthly_backtest(make_input_df(spark, "labeled_days", rows))
    )
    assert month == (parse_date("2024-02-01"), 40, 100, 50, 0, 50, 50, 0, 0.0)


def test_completed_run_is_resumed_only_with_explicit_run_id(store, golden):
    def count_responses(requests_df, run_id=None):
        sources = golden.files, golden.utilization, golden.interruptions
        return run_end_to_end(
            store, *sources, requests_df, training=FAST_TRAINING_CONFIG, run_id=run_id
        ).count()

    subset_df = golden.requests.where("request_id < 3")
    full_df = golden.requests
    assert [count_responses(subset_df), count_responses(full_df)] == [2, 6]
    assert [
        count_responses(subset_df, "monday"),
        count_responses(full_df, "monday"),
    ] == [2, 2]


def test_backtest_trains_only_on_past_data(history):
    rows = history.collect()
    months = experiments.run_monthly_backtest(history).collect()
    assert sorted(month.month_start.month for month in months) == [9, 10, 11]
    for month in months:
        test_labels = [
            row.label for row in rows if row.timeid.replace(day=1) == month.month_start
        ]
        assert month.n_train == sum(
            (month.month_start - row.timeid).days >= 7 for row in rows
        )
        assert (month.n_test, month.tp + month.fn) == (
            len(test_labels),
            sum(test_labels),
        )
        assert mean_recall(month) > 0.68


def test_backtest_returns_null_metrics_for_month_without_training_data(planted):
    recent_df = planted.where("timeid BETWEEN '2024-01-26' AND '2024-02-02'")
    [month] = to_sorted_tuples(experiments.run_monthly_backtest(recent_df))
    assert month == (parse_date("2024-02-01"), 0, 40, 0, None, None, None, None, None)


def test_cross_validate_by_aircraft_scores_each_aircraft_out_of_fold(history):
    scored_df = experiments.cross_validate_by_aircraft(history)
    assert_same_rows(
        scored_df.select(*KEY_COLUMNS, "label"), history.select(*KEY_COLUMNS, "label")
    )
    rows = scored_df.collect()
    assert len({(r.aircraftid, r.fold) for r in rows}) == len(
        {r.aircraftid for r in rows}
    )
    assert macro_recall(rows) > 0.68


def test_cross_validate_by_aircraft_returns_null_predictions_for_single_aircraft(
    planted,
):
    scored_df = experiments.cross_validate_by_aircraft(
        planted.where("aircraftid = 'AC-0'")
    )
    assert (
        to_sorted_tuples(scored_df.select("probability", "prediction"))
        == [(None, None)] * 100
    )


def test_feature_ablation_ranks_sensor_avg_most_important(history):
    results = {
        row.left_out: row for row in experiments.feature_ablation(history).collect()
    }
    assert len({(r.tp + r.fn, r.fp + r.tn) for r in results.values()}) == 1
    assert results["none"].balanced_accuracy > 0.7
    assert min(results.values(), key=mean_recall).left_out == "sensor_avg"


def test_longer_horizons_have_more_positives_on_the_same_rows(spark, fleet):
    results = sorted(training.horizon_models(spark, fleet.folder).collect())
    assert [r.horizon_days for r in results] == [1, 3, 7, 14]
    assert (
        len({(r.total_rows, r.n_test, r.tp + r.fp + r.fn + r.tn) for r in results}) == 1
    )
    assert [r.total_positive for r in results] == sorted(
        {r.total_positive for r in results}
    )
    assert mean_recall(results[2]) > 0.68


def test_ensemble_meets_recall_threshold_and_is_deterministic(history):
    ensemble, tree = sorted(challengers.evaluate_forest_challenger(history).collect())
    assert (
        ensemble.n_trees > tree.n_trees == 1
        and ensemble.tp + ensemble.fn == tree.tp + tree.fn
    )
    assert min(mean_recall(ensemble), mean_recall(tree)) > 0.68
    assert_same_rows(
        challengers.evaluate_forest_challenger(history.repartition(5)), [ensemble, tree]
    )
