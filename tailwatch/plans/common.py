"""Helpers shared by the named queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailwatch.functions.days import timestamp_ntz_literal
from tailwatch.models.matrix import filter_usable_rows
from tailwatch.models.registry import get_current_model
from tailwatch.models.scoring import score
from tailwatch.operators.events import aggregate_event_days
from tailwatch.operators.features import build_samples
from tailwatch.operators.labels import label_horizon
from tailwatch.sources.inputs import Inputs
from tailwatch.sources.scratch import scratch_path
from tailwatch.sources.store import Store


def create_scratch_store(spark: SparkSession, purpose: str) -> Store:
    """Create an empty store in the shared scratch directory."""
    return Store(spark, scratch_path(spark, purpose))


def split_into_two_loads(df: DataFrame, timestamp_col: str) -> list[DataFrame]:
    """Split a source into two batches at its approximate median arrival timestamp.

    Returns a single batch if there are no non-null timestamps.
    """
    median = df.agg(
        F.percentile_approx(timestamp_col, 0.5, 100).cast("string")
    ).first()[0]
    if median is None:
        return [df]
    in_first_batch = F.col(timestamp_col) <= timestamp_ntz_literal(median)
    return [df.where(in_first_batch), df.where(~in_first_batch)]


def load_samples(inputs: Inputs) -> DataFrame:
    """Return the four features for each aircraft-day where all of them are available."""
    return build_samples(inputs.files, inputs.utilization)


def load_labeled_samples(inputs: Inputs) -> DataFrame:
    """Compute the training table rows without writing them."""
    return label_horizon(
        load_samples(inputs), aggregate_event_days(inputs.interruptions)
    )


def load_scores(inputs: Inputs) -> DataFrame:
    """Score the samples with the current model."""
    return score(load_samples(inputs), get_current_model(inputs.models).tree)


def load_history(inputs: Inputs) -> DataFrame:
    """Return the usable rows of the labeled history."""
    return filter_usable_rows(inputs.labeled_days)
