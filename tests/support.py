"""Helpers for building input tables and for comparing results."""

import math
import os
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tailwatch.frames import create_local_df
from tailwatch.sources.schemas import FILE_SCHEMAS, conform_to_schema


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def data_dir(name: str) -> str:
    """Return the path to a folder of generated input tables, such as `sf0.01`."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def parse_date(text: str) -> date:
    return date.fromisoformat(text)


def parse_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_arrow_table(table_name: str, rows) -> pa.Table:
    """Build an Arrow table from tuples, using the named input table's file schema."""
    schema = to_arrow_schema(FILE_SCHEMAS[table_name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_input_df(spark: SparkSession, table_name: str, rows) -> DataFrame:
    """Build a DataFrame from tuples, conformed to the named input table's schema."""
    return conform_to_schema(
        create_local_df(spark, rows, FILE_SCHEMAS[table_name]), table_name
    )


def write_tables(folder: Path, **tables) -> str:
    """Write all six input tables to a folder as Parquet; omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in FILE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over a folder's input tables."""
    with duckdb.connect() as connection:
        for name in FILE_SCHEMAS:
            path = Path(folder) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).to_view(name)
        return pa.table(connection.sql(sql))


def to_sorted_tuples(result) -> list[tuple]:
    """Return the rows of a DataFrame, Arrow table or list as tuples in a canonical order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(map(tuple, result), key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    flattened = [
        item
        for value in row
        for item in (value if isinstance(value, list) else [value])
    ]
    non_float_key = [
        (value is None, str(value))
        for value in flattened
        if not isinstance(value, float)
    ]
    return non_float_key, [
        f"{value + 0.0:.9e}" for value in flattened if isinstance(value, float)
    ]


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, including duplicates, within float tolerance."""
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _column_types(table: pa.Table) -> list[tuple]:
    return [
        (
            field.name,
            [field.type.value_type] if pa.types.is_list(field.type) else field.type,
        )
        for field in table.schema
    ]


def assert_matches_sql(result: DataFrame | pa.Table, folder: str, sql: str) -> None:
    """Assert that the result has the same columns, types and rows as the reference SQL output."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(folder, sql)
    assert _column_types(actual) == _column_types(expected), (
        actual.schema,
        expected.schema,
    )
    assert_same_rows(actual, expected)


def executed_plan(df: DataFrame) -> str:
    """Run a query and return the final physical plan chosen by adaptive query execution (AQE)."""
    df.collect()
    lines, initial_plan_indent = [], None
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        indent = len(line) - len(line.lstrip(" :"))
        if initial_plan_indent is None or indent < initial_plan_indent:
            initial_plan_indent = indent if "== Initial Plan ==" in line else None
            lines.append(line)
    return "\n".join(lines)
