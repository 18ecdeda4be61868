"""Joins, row expansion and running totals that stay parallel under key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tailwatch.frames import shuffle_partitions

_NUM_SALTS = 4096
_COPIES_PER_CHUNK = 50_000


def salted_left_join(
    left_df: DataFrame,
    join_keys: list[str],
    lookup_dfs: Sequence[DataFrame],
    spread_by: Sequence[str],
) -> DataFrame:
    """Left-join `left_df` to lookup tables that are unique on `join_keys`.

    The salt is a hash of `spread_by`, which should distinguish rows that share a key. Lookup rows
    are replicated only for the salts present for their key, so infrequent keys add no overhead.
    `left_df` is scanned twice.
    """
    salted_df = left_df.withColumn(
        "salt", F.pmod(F.xxhash64(*spread_by), F.lit(_NUM_SALTS))
    )
    right_df = salted_df.groupBy(join_keys).agg(F.collect_set("salt").alias("salt"))
    for lookup_df in lookup_dfs:
        right_df = right_df.join(lookup_df, join_keys, "left")
    right_df = right_df.withColumn("salt", F.explode("salt"))
    return salted_df.join(right_df, [*join_keys, "salt"], "left").drop("salt")


def repartition_with_salt(df: DataFrame, key: str, spread_by: str) -> DataFrame:
    """Repartition by `key`, salting hot keys across multiple partitions.

    A key is hot if it has more rows than the average partition. The number of hot keys is
    therefore bounded by the partition count, so they are safe to broadcast.
    """
    partitions_needed = (
        F.col("count") * shuffle_partitions(df) / df.agg(F.count("*")).scalar()
    )
    shard_counts_df = (
        df.groupBy(key).count().select(key, F.ceil(partitions_needed).alias("n_shards"))
    )
    return (
        df.join(F.broadcast(shard_counts_df.where(F.col("n_shards") > 1)), key, "left")
        .withColumn("shard", F.pmod(F.xxhash64(spread_by), "n_shards"))
        .hint("rebalance", key, "shard")
        .drop("n_shards", "shard")
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row `count_col` times (at least once), numbering the copies in `copy_no`.

    Rows with large counts are split into chunks that are exploded in separate tasks.
    """
    last_index = F.col(count_col) - 1
    chunk_start = F.explode(F.sequence(F.lit(0), last_index, F.lit(_COPIES_PER_CHUNK)))
    chunks_df = df.withColumn("first_copy", chunk_start)
    # Set the partition count explicitly, or AQE would coalesce these still-small partitions.
    chunks_df = chunks_df.repartition(shuffle_partitions(df), *chunks_df.columns)
    copy_indices = F.sequence(
        "first_copy", F.least(F.col("first_copy") + _COPIES_PER_CHUNK - 1, last_index)
    )
    return chunks_df.withColumn("copy_no", F.explode(copy_indices)).drop(
        "first_copy", count_col
    )


def add_running_totals(
    df: DataFrame,
    keys: list[str],
    order_by: str,
    block_col: str,
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
    keep_if: Column | None = None,
) -> DataFrame:
    """Add `running_x` (including the current row) and `total_x` (per key) for each column `x`.

    A window partitioned only by key would sort a hot key in a single task. Instead, the window is
    also partitioned by `block_col`, and totals from preceding blocks are joined in from a per-block
    aggregate. `block_col` must be non-decreasing in `order_by`, and `order_by` must be unique
    within a key. `df` is scanned twice. Keys whose totals fail `keep_if` are filtered out before
    their rows are sorted.
    """
    agg_funcs = dict.fromkeys(sums, F.sum) | dict.fromkeys(maxima, F.max)
    block_window = Window.partitionBy(keys).orderBy(block_col)
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    total_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_window = (
        Window.partitionBy(*keys, block_col)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    block_totals_df = df.groupBy(*keys, block_col).agg(
        *[f(x).alias(x) for x, f in agg_funcs.items()]
    )
    offsets_df = block_totals_df.select(
        *keys,
        block_col,
        *[
            f(x).over(preceding_window).alias(f"carried_{x}")
            for x, f in agg_funcs.items()
        ],
        *[f(x).over(total_window).alias(f"total_{x}") for x, f in agg_funcs.items()],
    )
    if keep_if is not None:
        offsets_df = offsets_df.where(keep_if)
    running_columns = {
        f"running_{x}": F.zeroifnull(f"carried_{x}")
        + F.zeroifnull(F.sum(x).over(running_window))
        for x in sums
    } | {
        f"running_{x}": F.greatest(f"carried_{x}", F.max(x).over(running_window))
        for x in maxima
    }
    return (
        df.join(offsets_df, [*keys, block_col])
        .withColumns(running_columns)
        .drop(*[f"carried_{x}" for x in agg_funcs])
    )
