"""Test that approximate queries stay within their error bounds of the exact results."""

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tailwatch.models.matrix import filter_usable_rows
from tailwatch.operators import distributions, sensor_health
from tailwatch.operators.readings import parse_readings
from tailwatch.settings import FEATURE_COLUMNS


@pytest.fixture(params=["fleet", "awkward"])
def files(request):
    return request.getfixturevalue(request.param).files.repartition(5)


@pytest.fixture(params=["awkward", "many scores"])
def history(request, spark):
    if request.param == "awkward":
        return filter_usable_rows(request.getfixturevalue("awkward").labeled_days)
    uniform = [
        F.pmod(F.xxhash64("id", F.lit(n)), F.lit(10**9)) / 10**9 for n in range(3)
    ]
    return spark.range(120_000, numPartitions=7).select(
        uniform[0].alias("sensor_avg"),
        F.least(uniform[0], F.lit(0.9)).alias("flighthours"),
        (-uniform[0]).alias("flightcycles"),
        F.when(uniform[1] < 0.6, 0.5).otherwise(uniform[0]).alias("delayedminutes"),
        (uniform[2] < F.pow(uniform[0], 12)).cast("double").alias("label"),
    )


def assert_near_quantile(
    values: np.ndarray, estimate: float, quantile: float, tolerance: float
) -> None:
    assert estimate in values
    assert (values < estimate).sum() <= (quantile + tolerance) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - tolerance) * len(values) - 1


def test_feature_bins_within_error_bounds(history):
    history_pdf = history.toPandas()
    bins = distributions.approximate_bins(history).collect()
    assert len(bins) == 4 * 31
    for row in bins:
        assert row.n_rows == len(history_pdf)
        assert_near_quantile(
            history_pdf[row.feature].to_numpy(), row.boundary, row.cut_no / 32, 0.001
        )


def test_precision_recall_areas_within_error_bounds(history):
    history_pdf = history.toPandas()
    estimates = distributions.approximate_pr_areas(history).collect()
    assert {row.feature for row in estimates} == set(FEATURE_COLUMNS)
    for row in estimates:
        curve = (
            history_pdf.groupby(row.feature)
            .label.agg(["sum", "size"])
            .iloc[::-1]
            .cumsum()
        )
        precision = (curve["sum"] / curve["size"]).to_numpy()
        exact_area = np.trapezoid(
            [precision[0], *precision], [0, *curve["sum"] / history_pdf.label.sum()]
        )
        assert (row.n_rows, row.n_positive) == (
            len(history_pdf),
            history_pdf.label.sum(),
        )
        assert row.area_under_pr == pytest.approx(exact_area, abs=0.005)


def test_reading_quantiles_within_error_bounds(files):
    groups = defaultdict(list)
    for row in parse_readings(files).collect():
        groups[row.aircraftid, row.timeid.replace(day=1)].append(row.value)
    estimates = sensor_health.estimate_monthly_quantiles(files).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        values = np.array(groups[row.aircraftid, row.month_start])
        assert row.n_readings == len(values)
        for estimate, quantile in ((row.p05, 0.05), (row.p50, 0.5), (row.p95, 0.95)):
            assert_near_quantile(values, estimate, quantile, 0.01)


def test_reporting_activity_within_error_bounds(files):
    readings_by_day = defaultdict(list)
    for row in parse_readings(files).collect():
        readings_by_day[row.timeid].append(
            (row.aircraftid, row.file_path.rpartition("/")[2])
        )
    estimates = sensor_health.estimate_reporting_activity(files).collect()
    assert sorted(row.timeid for row in estimates) == sorted(readings_by_day)
    for row in estimates:
        window_days = [
            d for d in readings_by_day if timedelta(0) <= row.timeid - d < timedelta(7)
        ]
        aircraft, flights = zip(
            *(entry for d in window_days for entry in readings_by_day[d])
        )
        assert row.n_readings == len(flights)
        assert row.n_aircraft == pytest.approx(len(set(aircraft)), rel=0.05, abs=2)
        assert row.n_flights == pytest.approx(len(set(flights)), rel=0.05, abs=2)
