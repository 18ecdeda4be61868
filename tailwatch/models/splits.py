"""Deterministic train/test splits and cross-validation folds.

Rows are assigned by hashing a seed with their column values. Unlike random sampling, this is stable
under repartitioning, new rows and the recomputation of a lost partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailwatch.settings import KEY_COLUMNS, TrainingConfig
from tailwatch.skew import repeat_rows

_SPLIT_BUCKETS = 1_000_000


def _hash_bucket(salt: str, seed: int, by: Sequence[str], n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(f"{salt}/{seed}"), *by), F.lit(n_buckets)).cast(
        "int"
    )


def split_column(
    by: Sequence[str], config: TrainingConfig = TrainingConfig()
) -> Column:
    """Return `train` or `test`, determined by a hash of the `by` columns."""
    bucket = _hash_bucket("split", config.seed, by, _SPLIT_BUCKETS)
    return F.when(bucket < config.train_share * _SPLIT_BUCKETS, "train").otherwise(
        "test"
    )


def fold_column(by: Sequence[str], config: TrainingConfig = TrainingConfig()) -> Column:
    """Return a zero-based fold index, determined by a hash of the `by` columns."""
    return _hash_bucket("fold", config.seed, by, config.folds)


def assign_split(
    df: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    by: Sequence[str] = tuple(KEY_COLUMNS),
) -> DataFrame:
    """Add `split`, and `fold` for training rows. Rows are grouped by aircraft-day by default."""
    return df.withColumn("split", split_column(by, config)).withColumn(
        "fold", F.when(F.col("split") == "train", fold_column(by, config))
    )


def assign_split_by_row(
    df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Like `assign_split`, but assign every row independently, including duplicates."""
    numbered_df = repeat_rows(
        df.groupBy(df.columns).agg(F.count("*").alias("copies")), "copies"
    )
    return assign_split(numbered_df, config, by=numbered_df.columns).drop("copy_no")


def train_test_split(
    df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return the training and test sets assigned by `assign_split`."""
    assigned_df = assign_split(df, config)
    return assigned_df.where(F.col("split") == "train"), assigned_df.where(
        F.col("split") == "test"
    )


def split_by_aircraft_id(
    df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Assign a split per aircraft, so days that share an interruption do not leak across splits."""
    return (
        df.groupBy("aircraftid")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("label") == 1).alias("n_positive"),
        )
        .withColumn("split", split_column(["aircraftid"], config))
    )
