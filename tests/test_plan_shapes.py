"""Test physical plan properties that affect performance on large tables."""

import re

import pytest

from tailwatch.operators.requests import filter_sources_for_request
from tailwatch.plans.catalog import named_queries
from tailwatch.plans.common import load_labeled_samples
from tailwatch.sources.sensor_folder import read_sensor_folder
from tests.datasets import make_sensor_file
from tests.support import executed_plan

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def get_query_plan(spark, inputs, name: str) -> str:
    return executed_plan(named_queries()[name](spark, inputs.folder))


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


@pytest.mark.parametrize(
    "name",
    [
        "alert_episodes",
        "approx_reporting_aircraft",
        "feature_drift",
        "feature_run_up",
        "horizon_label_sweep",
        "inspection_schedule",
        "label_maturity",
        "model_disagreement",
        "point_in_time_scores",
        "recorder_fault_rates",
        "score_requests",
        "sensor_outages",
        "sensor_redeliveries",
        "source_lateness",
        "unanchored_events",
        "warning_lead_times",
        "weekly_model_monitor",
    ],
)
def test_scans_archive_once_without_python_udfs_or_cross_joins(spark, awkward, name):
    plan = get_query_plan(spark, awkward, name)
    assert len(re.findall(r"FileScan parquet \[[^\]]*content#", plan)) == 1
    assert not re.search("Python|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "name",
    [
        "sensor_csv_scan",
        "flight_sensor_summary",
        "batch_predictions",
        "train_test_split",
    ],
)
def test_row_wise_queries_do_not_shuffle(spark, awkward, name):
    assert count_shuffles(get_query_plan(spark, awkward, name)) == 0


def test_labeling_joins_reuse_aggregation_partitioning(golden):
    plan = executed_plan(load_labeled_samples(golden))
    assert count_shuffles(plan) == 4
    assert "EqualTo(subsystem,3453)" in plan
    assert "recorder_id" not in plan and "recorded_at" not in plan


@pytest.mark.parametrize(
    ("name", "most"), [("score_requests", 7), ("point_in_time_scores", 13)]
)
def test_request_tables_prune_both_sources_by_day(spark, golden, name, most):
    plan = get_query_plan(spark, golden, name)
    assert len(re.findall(r"BroadcastHashJoin \[timeid#\d+\], .* LeftSemi", plan)) == 2
    assert count_shuffles(plan) <= most


def test_top_risk_aircraft_applies_group_limit_before_shuffle(spark, golden):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_query_plan(spark, golden, "top_risk_aircraft"),
    )


def test_single_request_scans_only_files_for_requested_aircraft(
    spark, golden, tmp_path
):
    for aircraft_id in ("XY-AAA", "XY-BBB"):
        (tmp_path / f"f1-{aircraft_id}.csv").write_text(
            make_sensor_file(("2024-02-01", 1))
        )
    all_files_df = read_sensor_folder(spark, str(tmp_path))
    files_df, utilization_df = filter_sources_for_request(
        "XY-AAA", "2024-2-1", all_files_df, golden.utilization
    )

    assert len(files_df.collect()) == 1
    scan = files_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numFiles").value() == 1
    assert "EqualTo(aircraftid,XY-AAA)" in executed_plan(utilization_df)
