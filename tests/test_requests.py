"""Tests for request scoring against hand-computed results."""

import pytest

from tailwatch.jobs.scoring import score_single_request
from tailwatch.models.registry import get_current_model
from tailwatch.operators.requests import replay_requests
from tailwatch.plans import scoring
from tests.datasets import MAINTENANCE_MESSAGE, NO_MAINTENANCE_MESSAGE, make_sensor_file
from tests.support import (
    assert_same_rows,
    parse_timestamp,
    parse_date,
    make_input_df,
    run_sql,
    to_sorted_tuples,
)


def test_each_request_gets_one_prediction_or_error_status(spark, golden):
    assert to_sorted_tuples(scoring.score_requests(spark, golden.folder)) == [
        (1, "XY-AAA", parse_date("2024-02-24"), "ok", 0.0, NO_MAINTENANCE_MESSAGE),
        (2, "XY-AAA", parse_date("2024-03-01"), "ok", 1.0, MAINTENANCE_MESSAGE),
        (3, "XY-BBB", parse_date("2024-02-28"), "no_kpi_data", None, None),
        (4, "XY-BBB", parse_date("2024-03-01"), "no_sensor_data", None, None),
        (5, "XY-ZZZ", parse_date("2024-03-01"), "no_record", None, None),
        (6, "XY-AAA", None, "invalid_date", None, None),
    ]


@pytest.mark.parametrize(
    ("aircraft", "typed_day", "status"),
    [
        ("XY-AAA", "2024-2-29", "ok"),
        (" XY-AAA ", " 2024-02-24 ", "ok"),
        ("XY-BBB", "2024-02-28", "no_kpi_data"),
        (None, "2024-02-29", "no_record"),
        ("", None, "invalid_date"),
    ],
)
def test_score_single_request_returns_expected_status(
    golden, aircraft, typed_day, status
):
    sources = golden.files, golden.utilization, get_current_model(golden.models)
    [response] = score_single_request(aircraft, typed_day, *sources).collect()
    assert response.status == status


def test_replay_uses_data_available_as_of_request_time(spark, golden):
    files = [
        (
            "f1-XY-AAA.csv",
            1,
            parse_timestamp("2024-03-01 10:00"),
            make_sensor_file(("2024-03-01", 10)),
        ),
        (
            "f2-XY-AAA.csv",
            1,
            parse_timestamp("2024-03-09 10:00"),
            make_sensor_file(("2024-03-01", 90)),
        ),
    ]
    request_times = [
        "03-01 09:00",
        "03-01 10:00",
        "03-09 09:59:59.999999",
        "03-09 10:00",
    ]
    requests = [
        (i, "XY-AAA", "2024-03-01", parse_timestamp(f"2024-{ts}"))
        for i, ts in enumerate(request_times)
    ]
    tables = make_input_df(spark, "scoring_requests", requests), make_input_df(
        spark, "sensor_files", files
    )
    assert to_sorted_tuples(
        replay_requests(
            *tables, golden.utilization, get_current_model(golden.models).tree
        )
    ) == [
        (0, "no_record", None, None, 1.0, True),
        (1, "no_kpi_data", None, None, 1.0, True),
        (2, "ok", 10.0, 0.0, 1.0, True),
        (3, "ok", 50.0, 1.0, 1.0, False),
    ]


def test_decision_rule_matches_exactly_the_requests_it_explains(spark, awkward):
    explanations_df = scoring.verdict_explanations(spark, awkward.folder)
    predictions_sql = (
        f"SELECT request_id, prediction FROM ({scoring.SCORE_REQUESTS_SQL})"
    )
    expected = run_sql(awkward.folder, f"{predictions_sql} WHERE status = 'ok'")
    assert_same_rows(explanations_df.select("request_id", "prediction"), expected)
    explanations_pdf = explanations_df.toPandas()
    assert explanations_pdf.rule.nunique() > 2
    for rule, group in explanations_pdf.groupby("rule"):
        assert set(explanations_pdf.query(rule).request_id) == set(group.request_id)
