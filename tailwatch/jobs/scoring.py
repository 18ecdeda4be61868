"""Inference jobs that score requests or the whole fleet with a stored model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailwatch.frames import create_local_df
from tailwatch.jobs.refresh import AIRCRAFT_DAYS, known_features
from tailwatch.models.registry import Model
from tailwatch.models.scoring import score
from tailwatch.operators.features import build_samples
from tailwatch.operators.requests import (
    ANSWER_COLUMNS,
    score_requests,
    attach_features,
    parse_requests,
    get_request_features,
    filter_sources_for_request,
)
from tailwatch.settings import KEY_COLUMNS
from tailwatch.sources.store import Snapshot, Store, Table

FLEET_SCORES = Table("fleet_scores", "timeid")
ANSWERS = Table("answers")


def create_single_request(spark: SparkSession, aircraft: str, day: str) -> DataFrame:
    """Create a one-row request DataFrame from raw, unparsed input."""
    schema = "request_id long, aircraftid string, request_date string"
    return create_local_df(spark, [(1, aircraft, day)], schema)


def answer_requests(
    requests: DataFrame, files: DataFrame, utilization: DataFrame, model: Model
) -> DataFrame:
    """Return one row per request, with the model's verdict or a `status` explaining its absence."""
    features_df = get_request_features(requests, files, utilization)
    return score_requests(features_df, model).select(ANSWER_COLUMNS)


def score_single_request(
    aircraft: str | None,
    day: str | None,
    files: DataFrame,
    utilization: DataFrame,
    model: Model,
) -> DataFrame:
    """Score one request using only that aircraft's files and that aircraft-day's KPI rows."""
    sources = filter_sources_for_request(aircraft, day, files, utilization)
    return answer_requests(
        create_single_request(files.sparkSession, aircraft, day), *sources, model
    )


def score_from_stored_days(
    requests: DataFrame, snapshot: Snapshot, model: Model
) -> DataFrame:
    """Score requests from the `aircraft_days` table written by the refresh or streaming job.

    Reads only the requested weekly partitions and no sensor files. In addition to
    `ANSWER_COLUMNS`, each row has its day's features and label and the model's scores.
    """
    parsed_df = parse_requests(requests)
    features_df = known_features(
        snapshot.read(AIRCRAFT_DAYS, AIRCRAFT_DAYS.periods_of(parsed_df))
    )
    return score_requests(attach_features(parsed_df, features_df), model)


def score_fleet(
    store: Store, files: DataFrame, utilization: DataFrame, model: Model
) -> DataFrame:
    """Score every aircraft-day that has readings and KPIs, overwriting the stored scores."""
    scores_df = score(build_samples(files, utilization), model.tree).select(
        *KEY_COLUMNS,
        F.lit(model.model_id).cast("long").alias("model_id"),
        "leaf_no",
        "probability",
        "prediction",
    )
    with store.commit() as commit:
        commit.replace(FLEET_SCORES, scores_df)
    return commit.read(FLEET_SCORES)
