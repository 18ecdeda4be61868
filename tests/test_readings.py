"""Tests for parsing sensor files from a table or a directory on disk."""

import math
import random
from datetime import date
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import SparkRuntimeException

from tailwatch.functions.parsing import (
    parse_aircraft_id,
    parse_filename_date,
    extract_reading_values,
)
from tailwatch.jobs.archive import ingest_archive
from tailwatch.operators.readings import daily_means, parse_lines, parse_readings
from tailwatch.sources.scratch import materialize
from tailwatch.sources.sensor_folder import (
    read_sensor_folder,
    stream_sensor_folder,
    write_sensor_folder,
)
from tests.datasets import EDGE_CASE_DATES, EDGE_CASE_VALUES, make_sensor_file
from tests.support import (
    assert_same_rows,
    parse_timestamp,
    parse_date,
    make_input_df,
    to_sorted_tuples,
)

NOON = parse_timestamp("2024-03-01 12:00")


def make_sensor_files_df(spark, contents):
    rows = [
        (f"f{i}-XY-AAA.csv", 1, NOON, content) for i, content in enumerate(contents)
    ]
    return make_input_df(spark, "sensor_files", rows)


def reference_parse_line(line: str) -> str | tuple[date, float]:
    """Parse a line into (date, value), or return the rejection reason if it is invalid."""
    fields = line.split(";")
    if len(fields) < 3:
        return "short_line"
    parts = fields[0].split(" ")[0].split("-")
    has_date_format = (
        len(parts) == 3 and len(parts[0]) == 4 and max(map(len, parts[1:])) <= 2
    )
    if not has_date_format or set("".join(parts)) - set("0123456789"):
        return "bad_date"
    try:
        reading_date = date(*map(int, parts))
    except ValueError:
        return "bad_date"
    try:
        value = float(fields[2])
    except ValueError:
        return "bad_value"
    is_valid_number = set(fields[2]) <= set("0123456789+-.eE ") and math.isfinite(value)
    return (reading_date, value) if is_valid_number else "bad_value"


# Hypothesis strategies for synthetic sensor files with many deliberately malformed lines.
_dates = (
    st.sampled_from(EDGE_CASE_DATES)
    | st.dates().map(str)
    | st.text("012-T ", max_size=11)
)
_value_strategy = (
    st.sampled_from(EDGE_CASE_VALUES)
    | st.floats().map(repr)
    | st.text("019+-.eE fx", max_size=6)
)
_line_strategy = st.tuples(_dates, st.text('ñ "\r', max_size=2), _value_strategy).map(
    ";".join
) | st.text("; 1\r")
_file_content_strategy = st.tuples(
    st.sampled_from(["\n", "\r\n"]), st.lists(_line_strategy, max_size=25)
).map(lambda parts: parts[0].join(parts[1]))


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(contents=st.lists(_file_content_strategy, min_size=10, max_size=20))
def test_parse_lines_matches_reference_parser(spark, contents):
    expected = {
        (f"f{i}-XY-AAA.csv", line_no): reference_parse_line(line.removesuffix("\r"))
        for i, content in enumerate(contents)
        for line_no, line in enumerate(content.split("\n"), 1)
        if line_no > 1 and line.removesuffix("\r")
    }
    files_df = make_sensor_files_df(spark, contents)
    parsed = parse_lines(files_df).collect()
    assert {
        (r.file_path, r.line_no): r.reason or (r.timeid, r.value) for r in parsed
    } == expected

    for path, values in files_df.select(
        "file_path", extract_reading_values("content")
    ).collect():
        file_results = [
            result for (name, _), result in expected.items() if name == path
        ]
        assert values == [
            result[1] for result in file_results if isinstance(result, tuple)
        ]


def test_parse_aircraft_id_uses_last_two_basename_tokens(spark):
    expected = {
        "a/b-c/f1-20240214-QF-IHBY.csv": "QF-IHBY",
        "qf-ihby.csv": "qf-ihby",
        "a-b/plain.csv": None,
        "f1-QF-.csv": None,
        "f1--IHBY.csv": None,
        "f1-QF-IHBY.CSV": None,
        "f1-QF-IHBY.csv.tmp": None,
    }
    files_df = make_input_df(
        spark, "sensor_files", [(path, 1, NOON, "") for path in expected]
    )
    assert (
        dict(files_df.select("file_path", parse_aircraft_id("file_path")).collect())
        == expected
    )


def test_parse_filename_date_ignores_directory_names(spark):
    expected = {
        "x-20200101-y/f1-20240214-QF-IHBY.csv": parse_date("2024-02-14"),
        "x-20200101-y/f1-QF-IHBY.csv": None,
        "f1-20241399-QF-IHBY.csv": None,
    }
    files_df = make_input_df(
        spark, "sensor_files", [(path, 1, NOON, "") for path in expected]
    )
    assert (
        dict(files_df.select("file_path", parse_filename_date("file_path")).collect())
        == expected
    )


def test_daily_means_pool_readings_and_split_overnight_flights_by_date(golden):
    means_df = daily_means(golden.files).where(
        "aircraftid = 'XY-AAA' AND timeid < '2024-02-25'"
    )
    assert to_sorted_tuples(means_df) == [
        (parse_date("2024-02-23"), "XY-AAA", 3, 30.0),
        (parse_date("2024-02-24"), "XY-AAA", 1, 40.0),
    ]


def test_daily_mean_is_bitwise_identical_across_partition_counts(spark):
    rng = random.Random(1)
    values = [round(rng.uniform(-10, 9000), 3) for _ in range(2000)]
    files_df = make_sensor_files_df(
        spark, [make_sensor_file(("2024-02-01", value)) for value in values]
    )
    means = {
        daily_means(files_df.repartition(n)).first().sensor_avg for n in (1, 3, 11)
    }
    assert means == {math.fsum(values) / len(values)}


def test_strict_mode_error_includes_file_and_line_number(spark):
    valid = ("2024-02-01", 1)
    invalid = ("2024-02-01", "ERR")
    assert (
        parse_readings(
            make_sensor_files_df(spark, [make_sensor_file(valid) + "\n"]), strict=True
        ).count()
        == 1
    )
    with pytest.raises(
        SparkRuntimeException, match=r"f0-XY-AAA\.csv, line 3: bad_value"
    ):
        parse_readings(
            make_sensor_files_df(spark, [make_sensor_file(valid, invalid)]), strict=True
        ).count()


def test_reading_nested_folders_matches_table_input(spark, golden, tmp_path):
    for depth, row in enumerate(golden.files.collect()):
        path = tmp_path.joinpath(*["year=2024 +%20"] * depth, row.file_path)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(row.content.rstrip("\n").replace("\n", "\r\n").encode())
    folder_df = read_sensor_folder(spark, str(tmp_path))
    assert folder_df.dtypes == golden.files.dtypes
    assert_same_rows(daily_means(folder_df), daily_means(golden.files))


def test_hidden_and_empty_files_are_read_once_in_batch_and_warn_in_streaming(
    spark, store, tmp_path, caplog
):
    root = tmp_path / "in box"
    prefixes = [
        "a/",
        "_incoming/",
        "a/_",
        ".old/",
        "_metadata/",
        "_day=1/",
        "a/b/c/d/.%41 é",
    ]
    files = {
        f"{prefix}f-XY-AAA.csv": make_sensor_file(("2024-02-01", 1))
        for prefix in prefixes
    }
    files["empty-XY-AAA.csv"] = ""
    for name, content in (
        files | {"_SUCCESS": "", f".draft-{'0' * 32}": "unfinished"}
    ).items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(content)

    ingest_log = ingest_archive(store, read_sensor_folder(spark, str(root))).collect()
    actual = [
        (row.file_path.partition("/in box/")[2], row.n_readings) for row in ingest_log
    ]
    assert sorted(actual) == sorted(
        (name, int(bool(content))) for name, content in files.items()
    )
    stream_sensor_folder(spark, str(root))
    assert "cannot read 5 empty or hidden files" in caplog.text


def test_write_sensor_folder_is_idempotent_on_task_retry(spark, golden, tmp_path):
    folder = tmp_path / "packed"

    def fail_first_attempt_after_write(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is lost")

    def flaky_materialize(df):
        return materialize(df.mapInArrow(fail_first_attempt_after_write, df.schema))

    with patch("tailwatch.sources.sensor_folder.materialize", flaky_materialize):
        write_sensor_folder(parse_lines(golden.files), str(folder))
    assert_same_rows(
        daily_means(read_sensor_folder(spark, str(folder))), daily_means(golden.files)
    )
