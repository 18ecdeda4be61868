"""Filter labelled rows for training and compute their class weights."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailwatch.functions.metrics import class_count_aggs
from tailwatch.functions.numbers import all_finite
from tailwatch.settings import FEATURE_COLUMNS, KEY_COLUMNS

# In compatibility mode every row has this weight, so the classes stay imbalanced.
COMPAT_WEIGHT = 0.5


def is_usable() -> Column:
    """Check that a row has four finite features and a label of 0 or 1. Never evaluates to null."""
    return (
        all_finite(FEATURE_COLUMNS)
        & F.isnotnull("label")
        & F.col("label").isin(0.0, 1.0)
    )


def filter_usable_rows(labeled_df: DataFrame) -> DataFrame:
    """Return the rows that are valid for training or scoring. Duplicates are kept."""
    return labeled_df.where(is_usable())


def class_weights(df: DataFrame) -> DataFrame:
    """Return the row count and balanced class weight for each label present."""
    class_counts = F.stack(F.lit(2), F.lit(0.0), "n_negative", F.lit(1.0), "n_positive")
    total = F.col("n_negative") + F.col("n_positive")
    return (
        df.agg(*class_count_aggs())
        .select(class_counts.alias("label", "n_rows"), total.alias("total_rows"))
        .where(F.col("n_rows") > 0)
        .withColumn("weight", F.col("total_rows") / (2 * F.col("n_rows")))
        .withColumn("compat_weight", F.lit(COMPAT_WEIGHT))
    )


def with_class_weights(df: DataFrame) -> DataFrame:
    """Add a `weight` column with each row's class weight."""
    # Broadcast the class weights, which have at most two rows.
    return df.join(F.broadcast(class_weights(df).select("label", "weight")), "label")


def training_matrix(df: DataFrame) -> DataFrame:
    """Build estimator-agnostic training data: keys, ordered feature array, label and weight."""
    features = F.array(*FEATURE_COLUMNS).alias("features")
    return with_class_weights(df).select(*KEY_COLUMNS, features, "label", "weight")
