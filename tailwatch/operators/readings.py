"""Parse sensor files into typed readings and aggregate them to daily means.

A file has a header followed by lines such as `2024-02-14 18:24:46;NAV2;61.047`. Fields are parsed
by position. The aircraft ID comes from the file name and the date from each line.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailwatch.frames import cached, evaluate_once
from tailwatch.functions.numbers import is_finite, mean_from_totals, reading_totals_aggs
from tailwatch.functions.parsing import (
    parse_aircraft_id,
    parse_date_field,
    split_fields,
    split_lines,
    parse_value_field,
)
from tailwatch.settings import KEY_COLUMNS

READING_COLUMNS = ["file_path", "line_no", "aircraftid", "timeid", "value"]
REJECT_COLUMNS = ["file_path", "line_no", "line", "reason"]


def parse_lines(files: DataFrame, keep_headers: bool = False) -> DataFrame:
    """Return one row per non-empty line after the header, preserving file metadata columns.

    `reason` is null for a valid reading and otherwise holds the rejection reason. With
    `keep_headers`, every file, even an empty one, also produces a row whose reason is `header`.
    """
    files_with_aircraft = evaluate_once(
        files, aircraftid=parse_aircraft_id("file_path")
    )
    is_header = F.col("position") == 0
    has_text = F.col("line") != ""
    lines = (
        files_with_aircraft.select(
            "*", F.posexplode(split_lines("content")).alias("position", "line")
        )
        .where((is_header | has_text) if keep_headers else (~is_header & has_text))
        .withColumn("fields", split_fields("line"))
    )
    fields = F.col("fields")
    reason = (
        F.when(is_header, "header")
        .when(F.isnull("aircraftid"), "bad_file_name")
        .when(F.size(fields) < 3, "short_line")
        .when(F.isnull("timeid"), "bad_date")
        .when(~is_finite("value"), "bad_value")
    )
    return (
        evaluate_once(
            lines, timeid=parse_date_field(fields), value=parse_value_field(fields)
        )
        .withColumns({"line_no": F.col("position") + 1, "reason": reason})
        .drop("content", "position", "fields")
    )


def parse_readings(files: DataFrame, strict: bool = False) -> DataFrame:
    """Return valid readings with their file metadata columns. Duplicates are kept.

    With `strict`, a rejected line fails the query with an error giving the file and line number.
    """
    is_valid = F.isnull("reason")
    if strict:
        message = F.format_string("%s, line %d: %s", "file_path", "line_no", "reason")
        is_valid = F.when(is_valid, True).otherwise(F.raise_error(message))
    return parse_lines(files).where(is_valid).drop("line", "reason")


def rejected_lines(files: DataFrame) -> DataFrame:
    """Return invalid lines with their file path, line number and rejection reason."""
    return parse_lines(files).where(F.isnotnull("reason")).select(REJECT_COLUMNS)


def compute_daily_totals(files: DataFrame) -> DataFrame:
    """Compute the count and sum of readings per aircraft-day, which can be merged incrementally."""
    return (
        parse_readings(files)
        .groupBy(KEY_COLUMNS)
        .agg(*reading_totals_aggs(F.col("value")))
    )


def totals_to_means(totals: DataFrame) -> DataFrame:
    """Convert daily totals to `n_readings` and `sensor_avg`."""
    return totals.select(
        *KEY_COLUMNS, "n_readings", mean_from_totals().alias("sensor_avg")
    )


def daily_means(files: DataFrame) -> DataFrame:
    """Compute the mean reading per aircraft-day across all files."""
    return totals_to_means(compute_daily_totals(files))


@contextmanager
def totals_and_exceptions(
    lines: DataFrame, is_exception: Column, columns: list[str]
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the daily totals of regular lines, and `columns` of the lines matching `is_exception`.

    Both come from a single aggregation in which each exception is its own group. The cached data
    is therefore about the size of the two results, and the files are parsed only once.
    """
    exception = F.when(is_exception, F.struct(*columns)).alias("exception")
    with cached(
        lines.groupBy(*KEY_COLUMNS, exception).agg(*reading_totals_aggs(F.col("value")))
    ) as aggregated:
        yield (
            aggregated.where(F.isnull("exception")).drop("exception"),
            aggregated.where(F.isnotnull("exception")).select("exception.*"),
        )


def count_lines_per_file(files: DataFrame) -> DataFrame:
    """Return each file's metadata columns with its `aircraftid`, `n_readings` and `n_rejected`."""
    metadata_columns = files.drop("content").columns
    return (
        parse_lines(files, keep_headers=True)
        .groupBy(*metadata_columns, "aircraftid")
        .agg(
            F.count_if(F.isnull("reason")).alias("n_readings"),
            F.count_if(F.col("reason") != "header").alias("n_rejected"),
        )
    )
