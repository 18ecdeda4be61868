"""Generic DataFrame utilities."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_CONCURRENT_JOBS = 6
_MAX_BROADCAST_BYTES = 64 << 20
_BYTES_PER_BROADCAST_ROW = 64
_MIN_SCAN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
_FINE_SCAN_TASKS_PER_CORE = 6


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated exactly once per row.

    With `withColumn`, Spark inlines the expression into every filter that references it and may
    defer its evaluation into the loop of a later explode. It does neither with generator output,
    which matters for expensive expressions such as text parsing.
    """
    values = F.struct(*[column.alias(name) for name, column in columns.items()])
    return rows.select("*", F.inline(F.array(values)))


def constants(values: Iterable[float], kind: str) -> Column:
    """Build an array literal from a single string, avoiding one JVM call per element."""
    return F.split(F.lit(",".join(map(repr, values))), ",").cast(f"array<{kind}>")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def semi_join_wide_rows(
    wide_df: DataFrame, keys_df: DataFrame, key: str, narrow: DataFrame | None = None
) -> DataFrame:
    """Semi-join `wide_df` to `keys_df` on a string `key`, avoiding a wide shuffle if possible.

    The keys alone are joined first. The matched or unmatched keys, whichever set is smaller, are
    then broadcast for a semi or anti join. The wide rows are shuffled only if both sets are too
    large to broadcast. If given, `narrow` must contain the keys of all wide rows, and the keys are
    read from it instead.
    """
    narrow = wide_df if narrow is None else narrow
    flagged_df = narrow.select(key).join(
        keys_df.select(key, F.lit(True).alias("stays")), key, "left"
    )
    is_matched = F.isnotnull("stays")
    row_bytes = F.octet_length(key) + _BYTES_PER_BROADCAST_ROW
    key_filters = {"left_semi": is_matched, "left_anti": ~is_matched}
    sizes_df = flagged_df.agg(
        *[F.zeroifnull(F.sum(F.when(cond, row_bytes))) for cond in key_filters.values()]
    )
    n_bytes, join_type = min(zip(sizes_df.first(), key_filters))
    if n_bytes > _MAX_BROADCAST_BYTES:
        return wide_df.join(keys_df, key, "left_semi")
    broadcast_keys_df = F.broadcast(
        flagged_df.where(key_filters[join_type]).select(key).dropna()
    )
    return wide_df.where(F.isnotnull(key)).join(broadcast_keys_df, key, join_type)


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so reading it needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the context. Lost blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def fine_scans(spark: SparkSession) -> Iterator[None]:
    """Temporarily split file scans into several tasks per core, unless a minimum is already set.

    Spark targets one task per core, so a filter that skips most files leaves most cores idle.
    """
    if spark.conf.get(_MIN_SCAN_PARTITIONS_KEY, None) is not None:
        yield
        return
    n_cores = spark.sparkContext.defaultParallelism
    spark.conf.set(_MIN_SCAN_PARTITIONS_KEY, n_cores * _FINE_SCAN_TASKS_PER_CORE)
    try:
        yield
    finally:
        spark.conf.unset(_MIN_SCAN_PARTITIONS_KEY)


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently, in the caller's job group and scheduler pool."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
