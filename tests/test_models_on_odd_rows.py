"""Test that training query counts reconcile on duplicate, invalid and imbalanced data."""

import pytest

from tailwatch.plans import scoring, training
from tailwatch.plans.labeling import HORIZON_LABEL_SWEEP_SQL, TRAINING_TABLE_SQL
from tailwatch.plans.training import USABLE_ROWS_SQL
from tests import datasets
from tests.support import (
    assert_matches_sql,
    parse_date,
    run_sql,
    to_sorted_tuples,
    write_tables,
)


@pytest.fixture(params=["awkward", "one row"])
def folder(request, awkward, tmp_path):
    if request.param == "awkward":
        return awkward.folder
    single_row = parse_date("2023-09-01"), "XY-AAA", 60.0, 1.0, 1.0, 0.0, 1.0
    return write_tables(tmp_path, **datasets.GOLDEN_TABLES, labeled_days=[single_row])


def count_rows_and_positives(
    folder: str, sql: str, label_col: str = "label"
) -> tuple[int, int]:
    """Return the total and positive row counts of a SQL query."""
    return to_sorted_tuples(
        run_sql(folder, f"SELECT count(*), count_if({label_col} = 1)::INT FROM ({sql})")
    )[0]


def confusion_totals(*rows) -> tuple[int, int]:
    return sum(r.tp + r.fp + r.fn + r.tn for r in rows), sum(r.tp + r.fn for r in rows)


@pytest.mark.parametrize(
    "query", [training.train_and_evaluate, training.train_and_evaluate_compat]
)
def test_train_and_test_splits_cover_all_usable_rows(spark, folder, query):
    splits = query(spark, folder).collect()
    assert {(r.total_rows, r.total_positive) for r in splits} == {
        count_rows_and_positives(folder, USABLE_ROWS_SQL)
    }
    assert confusion_totals(*splits) == count_rows_and_positives(
        folder, USABLE_ROWS_SQL
    )
    for row in splits:
        assert row.accuracy == ((row.tp + row.tn) / row.n_rows if row.n_rows else None)


def test_cross_validation_scores_every_fold(spark, folder):
    trials = training.cross_validation(spark, folder).collect()
    assert sum(trial.is_best for trial in trials) == 1
    for trial in trials:
        assert trial.total_rows == count_rows_and_positives(folder, USABLE_ROWS_SQL)[0]
        assert len(trial.fold_f1) == 3 and all(0 <= f1 <= 1 for f1 in trial.fold_f1)


@pytest.mark.parametrize(
    "query", [training.train_test_split, training.unseen_aircraft_predictions]
)
def test_returns_all_usable_rows(spark, folder, query):
    result_df = query(spark, folder).select("timeid", "aircraftid", "label")
    assert_matches_sql(
        result_df, folder, f"SELECT timeid, aircraftid, label FROM ({USABLE_ROWS_SQL})"
    )


@pytest.mark.parametrize(
    "query", [training.feature_ablation, training.tree_ensemble_challenger]
)
def test_all_models_are_evaluated_on_test_split(spark, folder, query):
    test_rows = (
        training.train_test_split(spark, folder).where("split = 'test'").collect()
    )
    expected = len(test_rows), sum(row.label for row in test_rows)
    assert {confusion_totals(row) for row in query(spark, folder).collect()} == {
        expected
    }


def test_backtest_evaluates_all_rows_in_each_test_month(spark, folder):
    months_df = training.monthly_backtest(spark, folder).select("month_start", "n_test")
    expected_sql = f"""SELECT date_trunc('month', timeid)::DATE AS month_start, count(*) AS n_test
                 FROM ({USABLE_ROWS_SQL}) GROUP BY 1 ORDER BY 1 OFFSET 1"""
    assert_matches_sql(months_df, folder, expected_sql)


def test_counts_positives_per_horizon(spark, folder):
    for row in training.horizon_models(spark, folder).collect():
        expected = count_rows_and_positives(
            folder, HORIZON_LABEL_SWEEP_SQL, f"label_{row.horizon_days}"
        )
        assert (row.total_rows, row.total_positive) == expected
        assert row.n_test == confusion_totals(row)[0]


def test_candidate_model_is_evaluated_on_full_new_training_table(spark, folder):
    [row] = training.retrain_and_promote(spark, folder).collect()
    assert (
        (row.n_rows, row.n_positive)
        == confusion_totals(row)
        == count_rows_and_positives(folder, TRAINING_TABLE_SQL)
    )


def test_end_to_end_run_scores_only_requests_with_ok_status(spark, folder):
    responses_df = scoring.raw_to_verdicts(spark, folder)
    expected_sql = f"SELECT request_id, status FROM ({scoring.SCORE_REQUESTS_SQL})"
    assert_matches_sql(
        responses_df.select("request_id", "status"), folder, expected_sql
    )
    for row in responses_df.collect():
        non_null_flags = [
            value is not None for value in (row.label, row.probability, row.prediction)
        ]
        assert non_null_flags == [row.status == "ok"] * 3
        assert row.status != "ok" or row.prediction == (row.probability > 0.5)
