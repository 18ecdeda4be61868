"""Tests for the reports against hand-computed results for three synthetic aircraft."""

from concurrent.futures import ThreadPoolExecutor
from math import log, nan, sqrt

import pytest

from tailwatch.plans.catalog import named_queries
from tests.datasets import GOLDEN_TABLES, make_sensor_file, make_leaf, make_model_row
from tests.support import assert_same_rows, parse_timestamp, parse_date, write_tables

A, B, C = "XY-AAA", "XY-BBB", "XY-CCC"
EARLY = parse_timestamp("2024-03-03 02:00")
LATE = parse_timestamp("2024-03-14 02:00")


def feb(day: int):
    return parse_date(f"2024-02-{day:02}")


def mar(day: int):
    return parse_date(f"2024-03-{day:02}")


def psi(observed: list[int], expected: list[int]) -> float:
    p, q = (
        [(n + 0.5) / (sum(counts) + len(counts) / 2) for n in counts]
        for counts in (observed, expected)
    )
    return sum((x - y) * log(x / y) for x, y in zip(p, q))


def expected_lag_rows(source: str, counts_by_lag: dict[int, int]) -> list[tuple]:
    cumulative = {
        lag: sum(n for other_lag, n in counts_by_lag.items() if other_lag <= lag)
        for lag in counts_by_lag
    }
    return [
        (source, lag, n, cumulative[lag] / max(cumulative.values()))
        for lag, n in counts_by_lag.items()
    ]


# Rows appended to the golden tables: alerts and interruptions six and seven days apart, a stuck
# sensor, a redelivered file, a KPI correction, flights without sensor data, and duplicate or
# invalid labeled rows.
EXTRA_ROWS = {
    "sensor_files": [
        ("f09-XY-AAA.csv", 2, LATE, make_sensor_file((mar(6), 90))),
        (
            "f10-XY-AAA.csv",
            2,
            LATE,
            make_sensor_file((mar(13), 60), (mar(13), "ERR"), (mar(13), 60)),
        ),
        ("resent/f08-XY-CCC.csv", None, LATE, None),
    ],
    "aircraft_utilization": [
        (mar(6), A, 0.5, 1, 10, parse_timestamp("2024-03-07 02:00")),
        (mar(6), A, 1.0, 1, 0, LATE),
        (mar(13), A, 1.0, 1, 0, LATE),
        (mar(2), C, 2.0, 1, 0, LATE),
        (mar(3), C, 0.0, 0, 0, LATE),
        (mar(4), C, 3.0, 2, 0, LATE),
    ],
    "operation_interruptions": [
        (5, A, parse_timestamp("2024-03-07 10:00"), "3453", LATE),
        (6, C, parse_timestamp("2024-03-08 10:00"), "2100", LATE),
        (7, B, parse_timestamp("2024-03-02 10:00"), "3453", LATE),
    ],
    "labeled_days": [
        (feb(1), A, sensor, 1, 2, 3, label)
        for sensor, label in zip(
            [10, 10, 40, 50, 50, nan, 1, 1], [0, 0, 0, 0, 1, 1, None, 2]
        )
    ],
    "tree_models": [make_model_row(2, "2022-01-01", [make_leaf(0, 0, 1)])],
}

EXPECTED = {
    "same_day_label": [
        (feb(23), A, 30.0, 4.5, 2.0, 0.0, 0, 0.0),
        (feb(24), A, 40.0, 1.0, 1.0, 15.0, 0, 0.0),
        (feb(29), A, 50.0, 2.5, 1.0, 0.0, 0, 0.0),
        (mar(1), A, 70.0, 2.0, 1.0, 90.0, 2, 1.0),
        (mar(2), A, 80.0, 3.0, 1.0, 0.0, 0, 0.0),
        (mar(6), A, 90.0, 1.0, 1.0, 0.0, 0, 0.0),
        (mar(13), A, 60.0, 1.0, 1.0, 0.0, 0, 0.0),
        (feb(27), B, 5.0, 6.0, 1.0, 5.0, 0, 0.0),
        (mar(1), C, 9.0, 1.5, 1.0, 30.0, 0, 0.0),
    ],
    "lookback_days": [
        *[(feb(day), A, 1, mar(1)) for day in (24, 25, 26, 27, 28, 29)],
        *[(mar(day), A, 1, mar(7)) for day in (1, 2, 3, 4, 5, 6)],
        (feb(24), B, 1, mar(1)),
        *[(feb(day), B, 2, mar(1)) for day in (25, 26, 27, 28, 29)],
        (mar(1), B, 1, mar(2)),
    ],
    "class_weights": [(0.0, 4, 5, 0.625, 0.5), (1.0, 1, 5, 2.5, 0.5)],
    "training_matrix": [
        *[
            (feb(1), A, [sensor, 1.0, 2.0, 3.0], 0.0, 0.625)
            for sensor in (10.0, 10.0, 40.0, 50.0)
        ],
        (feb(1), A, [50.0, 1.0, 2.0, 3.0], 1.0, 2.5),
    ],
    "pr_curve": [
        (1, 0.75, 1, 1, 0, 3, 0.5, 1.0, 0.25),
        (2, 0.25, 1, 4, 0, 0, 0.2, 1.0, 1.0),
    ],
    "leaf_report": [
        (1, [None] * 4, [40.0, None, None, None], 0.25, 3, 0, 0.0),
        (2, [40.0, None, None, None], [None] * 4, 0.75, 2, 1, 0.5),
    ],
    "model_disagreement": [(2, 5, 0, 4, 0, 3)],
    "feature_alarm_thresholds": [
        ("sensor_avg", 40.0, 1, 1, 0, 3, 0.875),
        ("flighthours", 1.0, 0, 0, 1, 4, 0.5),
        ("flightcycles", 2.0, 0, 0, 1, 4, 0.5),
        ("delayedminutes", 3.0, 0, 0, 1, 4, 0.5),
    ],
    "feature_drift": [
        ("sensor_avg", feb(1), 4, 4, psi([1, 2, 1, 0], [2, 1, 2, 0])),
        ("sensor_avg", mar(1), 5, 4, psi([1, 0, 0, 4], [2, 1, 2, 0])),
        ("flighthours", feb(1), 4, 2, psi([1, 3], [5, 0])),
        ("flighthours", mar(1), 5, 2, psi([2, 3], [5, 0])),
        ("flightcycles", feb(1), 4, 2, psi([4, 0], [5, 0])),
        ("flightcycles", mar(1), 5, 2, 0.0),
        ("delayedminutes", feb(1), 4, 2, psi([2, 2], [5, 0])),
        ("delayedminutes", mar(1), 5, 2, psi([3, 2], [5, 0])),
    ],
    "feature_run_up": [
        (0, 1, 70.0, 2.0, 1.0, 90.0),
        (1, 2, 70.0, 1.75, 1.0, 0.0),
        (3, 1, 5.0, 6.0, 1.0, 5.0),
        (4, 1, 5.0, 6.0, 1.0, 5.0),
        (5, 1, 80.0, 3.0, 1.0, 0.0),
        (6, 2, 55.0, 1.5, 1.0, 52.5),
        (7, 2, 40.0, 3.5, 1.5, 0.0),
        (12, 1, 40.0, 1.0, 1.0, 15.0),
        (13, 1, 30.0, 4.5, 2.0, 0.0),
        *[(days, 0, None, None, None, None) for days in (2, 8, 9, 10, 11)],
    ],
    "flight_sensor_summary": [
        ("archive/f01-XY-AAA.csv", A, 2, 15.0, 10.0, 20.0, sqrt(50), 10.0, False),
        ("archive/f02-XY-AAA.csv", A, 2, 50.0, 40.0, 60.0, sqrt(200), 20.0, False),
        ("archive/f03-XY-AAA.csv", A, 1, 50.0, 50.0, 50.0, None, None, False),
        ("archive/f04-XY-AAA.csv", A, 1, 70.0, 70.0, 70.0, None, None, False),
        ("archive/f05-XY-AAA.csv", A, 1, 80.0, 80.0, 80.0, None, None, False),
        ("archive/f06-XY-BBB.csv", B, 1, 5.0, 5.0, 5.0, None, None, False),
        ("archive/f07-XY-BBB.csv", B, 1, 7.0, 7.0, 7.0, None, None, False),
        ("archive/f08-XY-CCC.csv", C, 1, 9.0, 9.0, 9.0, None, None, False),
        ("f09-XY-AAA.csv", A, 1, 90.0, 90.0, 90.0, None, None, False),
        ("f10-XY-AAA.csv", A, 2, 60.0, 60.0, 60.0, 0.0, 0.0, True),
    ],
    "sensor_redeliveries": [
        ("f08-XY-CCC.csv", 2, 2, EARLY, LATE, "resent/f08-XY-CCC.csv")
    ],
    "recorder_fault_rates": [
        (1, 8, 0, 10, 0, 0.0),
        (2, 2, 0, 3, 1, 0.25),
        (None, 1, 1, 0, 0, None),
    ],
    "top_risk_aircraft": [
        (feb(23), 1, A, 0.25, 0.0, 30.0),
        (feb(24), 1, A, 0.25, 0.0, 40.0),
        (feb(27), 1, B, 0.25, 0.0, 5.0),
        (feb(29), 1, A, 0.75, 1.0, 50.0),
        (mar(1), 1, A, 0.75, 1.0, 70.0),
        (mar(1), 2, C, 0.25, 0.0, 9.0),
        (mar(2), 1, A, 0.75, 1.0, 80.0),
        (mar(6), 1, A, 0.75, 1.0, 90.0),
        (mar(13), 1, A, 0.75, 1.0, 60.0),
    ],
    "inspection_schedule": [(A, 1, feb(29), 4), (A, 2, mar(13), 1)],
    "alert_episodes": [
        (A, feb(29), mar(6), 4, 0.75, True),
        (A, mar(13), mar(13), 1, 0.75, False),
    ],
    "warning_lead_times": [
        (mar(1), A, 3, 2, 1, "warned"),
        (mar(7), A, 3, 3, 6, "warned"),
        (mar(1), B, 1, 0, None, "missed"),
        (mar(2), B, 1, 0, None, "missed"),
    ],
    "weekly_model_monitor": [
        (feb(19), 0, 0, 1, 1, 0.5, 0.0, None, True),
        (feb(26), 3, 0, 1, 1, 0.8, 0.75, 1.0, False),
        (mar(4), 1, 0, 0, 0, 1.0, 1.0, 1.0, False),
        (mar(11), 0, 1, 0, 0, 0.0, None, 0.0, False),
    ],
    "risk_calibration": [(0.25, 4, 2, 0.5), (0.75, 3, 3, 1.0)],
    "interruption_rates": [
        (mar(1), "3453", 5, 2, 13.5, 8.0, 5000 / 13.5, 625.0),
        (mar(1), "2100", 2, 1, 13.5, 8.0, 2000 / 13.5, 250.0),
    ],
    "usage_between_interruptions": [
        (mar(1), A, None, None, 4, 10.0, 5.0),
        (mar(7), A, mar(1), 6, 2, 4.0, 2.0),
        (mar(1), B, None, None, 2, 6.0, 1.0),
        (mar(2), B, mar(1), 1, 0, 0.0, 0.0),
    ],
    "repeat_fault_chains": [
        (A, "3453", mar(1), mar(7), 2, 3),
        (B, "3453", mar(1), mar(2), 2, 2),
    ],
    "source_coverage": [
        (A, feb(1), 3, 0, 0, 1.0),
        (A, mar(1), 4, 0, 0, 1.0),
        (B, feb(1), 1, 1, 0, 0.5),
        (B, mar(1), 0, 0, 1, 0.0),
        (C, mar(1), 1, 0, 3, 0.25),
    ],
    "source_lateness": [
        *expected_lag_rows("sensor", {1: 3, 2: 2, 3: 1, 4: 1, 5: 1, 8: 2, 9: 3}),
        *expected_lag_rows(
            "kpi", {1: 3, 2: 3, 3: 1, 5: 1, 8: 2, 9: 1, 10: 1, 11: 1, 12: 1}
        ),
        *expected_lag_rows("interruption", {2: 4, 6: 1, 7: 1, 12: 1}),
    ],
    "kpi_corrections": [
        (mar(6), A, 2, parse_timestamp("2024-03-07 02:00"), LATE, 0.5, 0.0, -10.0)
    ],
    "sensor_outages": [(C, mar(2), mar(4), 2, 5.0)],
    "subsystem_label_balance": [("3453", 4, 9, 6, 6 / 9), ("2100", 2, 9, 1, 1 / 9)],
    "unanchored_events": [
        (mar(7), A, "both", 3, 2),
        (mar(1), B, "sensor", 1, 1),
        (mar(2), B, "both", 1, 1),
    ],
    "compat_differences": [(feb(1), 4, 3, 4, 2, 1), (mar(1), 5, 3, 7, 2, 2)],
    "label_maturity": [
        (feb(23), A, 0.0, None, "negative"),
        (feb(24), A, 1.0, EARLY, "late_positive"),
        (feb(29), A, 1.0, EARLY, "positive"),
        (mar(1), A, 1.0, EARLY, "positive"),
        (mar(2), A, 1.0, LATE, "late_positive"),
        (mar(6), A, 1.0, LATE, "late_positive"),
        (mar(13), A, 0.0, None, "open"),
        (feb(27), B, 1.0, EARLY, "positive"),
        (mar(1), C, 0.0, None, "negative"),
    ],
}


@pytest.fixture(scope="module")
def reports(spark, tmp_path_factory):
    """Yield report futures by name. Small queries mostly wait, so they run concurrently."""
    tables = GOLDEN_TABLES | {
        name: GOLDEN_TABLES.get(name, []) + rows for name, rows in EXTRA_ROWS.items()
    }
    folder = write_tables(tmp_path_factory.mktemp("worked"), **tables)
    pool = ThreadPoolExecutor(4)

    def run_report(name):
        return named_queries()[name](spark, folder).toArrow()

    yield {name: pool.submit(run_report, name) for name in EXPECTED}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(reports, name):
    assert_same_rows(reports[name].result(), EXPECTED[name])


def test_anomaly_detection_requires_7_baseline_days_in_28_day_window(spark, tmp_path):
    baseline = [
        (feb(day), value) for day, value in enumerate([9, 11, 9, 11, 9, 11, 10], 2)
    ]
    latest = {A: (mar(1), 6.9), B: (mar(1), 12.9), C: (mar(2), 99)}
    files = [
        (f"f-{aircraft_id}.csv", 1, LATE, make_sensor_file(*baseline, reading))
        for aircraft_id, reading in latest.items()
    ]
    anomalies_df = named_queries()["sensor_anomalies"](
        spark, write_tables(tmp_path, sensor_files=files)
    )
    assert_same_rows(
        anomalies_df.where("timeid >= '2024-03-01'"),
        [
            (mar(1), A, 6.9, 7, 10.0, 1.0, True),
            (mar(1), B, 12.9, 7, 10.0, 1.0, False),
            (mar(2), C, 99.0, 6, 61 / 6, sqrt(29 / 30), False),
        ],
    )
