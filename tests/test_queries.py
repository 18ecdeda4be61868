"""Test every named query against its independent reference SQL and on empty input."""

import sys
from concurrent.futures import ThreadPoolExecutor

import pytest

from tailwatch.plans import sensors
from tailwatch.plans.catalog import named_queries
from tests.support import assert_matches_sql

QUERIES = named_queries()
# These queries produce the same result as a simpler query, so they reuse its reference SQL.
EQUIVALENT_SQL = {
    "sensor_folder_compaction": sensors.DAILY_SENSOR_AVG_SQL,
}
REFERENCE_SQL = {
    name: getattr(
        sys.modules[query.__module__], f"{name.upper()}_SQL", EQUIVALENT_SQL.get(name)
    )
    for name, query in QUERIES.items()
}
EMPTY_INPUT_ROW_COUNTS = {
    "approx_area_under_pr": 4,
    "cross_validation": 9,
    "train_and_evaluate": 2,
    "train_and_evaluate_compat": 2,
    "logistic_baseline": 1,
    "tree_ensemble_challenger": 2,
    "feature_ablation": 5,
    "horizon_models": 4,
    "retrain_and_promote": 1,
}


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield a future per selected test case. Small queries mostly wait, so run them concurrently."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    folders = {
        case["dataset"]: request.getfixturevalue(case["dataset"]).folder
        for case in cases
    }

    def run_query(name, dataset):
        return QUERIES[name](spark, folders[dataset]).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["dataset"]): pool.submit(run_query, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", ["fleet", "awkward", "empty"])
@pytest.mark.parametrize("name", [name for name, sql in REFERENCE_SQL.items() if sql])
def test_query_matches_reference_sql(results, request, name, dataset):
    folder = request.getfixturevalue(dataset).folder
    assert_matches_sql(results[name, dataset].result(), folder, REFERENCE_SQL[name])


@pytest.mark.parametrize("dataset", ["empty"])
@pytest.mark.parametrize(
    "name", [name for name, sql in REFERENCE_SQL.items() if not sql]
)
def test_query_without_reference_sql_handles_empty_input(results, name, dataset):
    assert results[name, dataset].result().num_rows == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )
