"""Helpers for building and checking small document tables. All texts are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tailwatch.frames import create_local_df
from tests.support import assert_same_rows

DOCUMENT_SCHEMA = "doc_id long, text string"

# Column names that collide with the operators' internal or output columns, or need quoting.
CONFLICTING_COLUMNS = (
    "key_id key_text carried_2 row content range place rank group position node root bag words"
    " matches repeats ids shard slot Score kept n_words a.b"
).split()


def random_text(
    n_words: int, seed: int = 0, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate a text of random, mostly unique words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 9))) for _ in range(n_words)
    )


EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\r\n\v\f"),
    (904, "\0 İSTANBUL ΟΔΟΣ 漢字。\U0001f600 é  "),
    (905, random_text(30_000, seed=905)),
    (906, "x" * 100_000),
    (907, random_text(40, seed=907)),
    (907, random_text(40, seed=907)),
    (908, random_text(40, seed=1908)),
    (908, random_text(40, seed=2908)),
    (None, random_text(40, seed=907)),
    (None, None),
    (-(2**63), random_text(25, seed=909)),
]


def make_documents_df(spark, rows, schema: str = DOCUMENT_SCHEMA) -> DataFrame:
    """Create a two-partition DataFrame with an extra column for each of CONFLICTING_COLUMNS."""
    docs = create_local_df(spark, rows, schema).repartition(2)
    return docs.selectExpr(
        "*", *[f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS]
    )


def collect_results(df: DataFrame, *added_columns: str) -> list[dict]:
    """Check that the passthrough columns are unchanged, then return the rows without them."""
    table = df.toArrow()
    passthrough_columns = [
        name for name in CONFLICTING_COLUMNS if name.lower() not in added_columns
    ]
    assert table.column_names[-len(passthrough_columns) - len(added_columns) :] == [
        *passthrough_columns,
        *added_columns,
    ]
    assert all(set(table[name].to_pylist()) <= {name} for name in passthrough_columns)
    return table.drop_columns(passthrough_columns).to_pylist()


def write_table(directory: Path, name: str, **columns: pa.Array | list) -> None:
    pq.write_table(pa.table(columns), directory / f"{name}.parquet")


def assert_matches_sql(result_df: DataFrame, directory: str, sql: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query result."""
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(f"{directory}/{name}.parquet").to_view(name)
        actual = result_df.toArrow()
        expected = pa.table(conn.sql(sql))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return any(name in plan for name in ("Python", "Arrow", "Pandas"))
