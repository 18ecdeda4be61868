"""Test batch job output, crash recovery, idempotency and out-of-order loads."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tailwatch.jobs import archive, corrections
from tailwatch.jobs.scoring import score_fleet
from tailwatch.models.registry import get_current_model
from tailwatch.operators.readings import daily_means
from tailwatch.plans import scoring, sensors
from tailwatch.sources.sensor_folder import read_sensor_folder
from tests.datasets import make_sensor_file
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_same_rows,
    parse_timestamp,
    parse_date,
    make_input_df,
    to_sorted_tuples,
)


def get_raw_sources(inputs):
    return inputs.files, inputs.utilization, inputs.interruptions


def split_into_three_loads(df):
    """Split a DataFrame into three loads by row hash, ignoring arrival order."""
    return [
        df.where(F.pmod(F.xxhash64(*df.columns), F.lit(3)) == bucket)
        for bucket in range(3)
    ]


@pytest.mark.parametrize(("target_bytes", "most_files"), [(1, 8), (10_000, 4)])
def test_compaction_never_splits_a_flight(
    spark, store, golden, target_bytes, most_files
):
    folder = archive.compact_archive(store, golden.files, target_bytes)
    output_files = list(Path(folder).glob("*.csv"))
    assert 3 <= len(output_files) <= most_files
    assert all(
        path.read_text().startswith("ts;channel;value\n2024-") for path in output_files
    )
    assert_same_rows(
        daily_means(read_sensor_folder(spark, folder)), daily_means(golden.files)
    )


def test_compaction_does_not_split_flight_spanning_arrow_batches(spark, store):
    long_flight = make_sensor_file(*[("2024-02-01", value) for value in range(25_000)])
    files_df = make_input_df(
        spark,
        "sensor_files",
        [("f-XY-AAA.csv", 1, parse_timestamp("2024-02-02"), long_flight)],
    )
    [output_file] = Path(archive.compact_archive(store, files_df, target_bytes=1)).glob(
        "*.csv"
    )
    assert output_file.read_text() == long_flight


def test_sensor_file_merge_is_idempotent_and_order_independent(
    store, awkward, stop_at_commit
):
    first, second, third = split_into_three_loads(awkward.files)
    corrections.merge_sensor_files(store, first)
    stop_at_commit()
    with pytest.raises(SimulatedCrash):
        corrections.merge_sensor_files(store, third)
    for load_df in (second, third, first):
        means_df = corrections.merge_sensor_files(store, load_df)
    assert_matches_sql(means_df, awkward.folder, sensors.DAILY_SENSOR_AVG_MERGE_SQL)


def test_superseded_file_is_excluded_from_daily_means(spark, store):
    first_delivery = [
        (
            "a/f1-XY-AAA.csv",
            1,
            parse_timestamp("2024-02-02"),
            make_sensor_file(("2024-02-01", 1e300), ("2000-01-01", 1)),
        ),
        (
            "a/f2-XY-AAA.csv",
            1,
            parse_timestamp("2024-02-02"),
            make_sensor_file(("2024-02-01", 0.1)),
        ),
    ]
    corrections.merge_sensor_files(
        store, make_input_df(spark, "sensor_files", first_delivery)
    )
    redelivery_df = make_input_df(
        spark,
        "sensor_files",
        [("b/f1-XY-AAA.csv", 1, parse_timestamp("2024-02-02"), None)],
    )
    means_df = corrections.merge_sensor_files(store, redelivery_df)
    assert to_sorted_tuples(means_df) == [
        (parse_date("2024-02-01"), "XY-AAA", 1, 1, 0.1)
    ]


def test_score_fleet_overwrites_previous_scores(store, golden, awkward):
    for inputs in (awkward, golden):
        scores_df = score_fleet(
            store, inputs.files, inputs.utilization, get_current_model(inputs.models)
        )
    assert_matches_sql(scores_df, golden.folder, scoring.SCORE_FLEET_SQL)
