"""End-to-end pipeline: labelling, training and scoring stages that share only stored tables."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailwatch.jobs.quarantine import REJECTED_KPIS, REJECTED_LINES
from tailwatch.jobs.refresh import AIRCRAFT_DAYS, merge_arrivals
from tailwatch.jobs.scoring import ANSWERS, score_from_stored_days
from tailwatch.jobs.training import METRICS, train_model
from tailwatch.jobs.training_table import LABELLING_JOB, TRAINING_TABLE
from tailwatch.models.registry import MODELS, load_model
from tailwatch.operators.requests import REQUEST_COLUMNS
from tailwatch.settings import Target, TrainingConfig
from tailwatch.sources.store import Snapshot, Store

logger = logging.getLogger(__name__)

_OUTPUT_TABLES = (
    AIRCRAFT_DAYS,
    TRAINING_TABLE,
    REJECTED_LINES,
    REJECTED_KPIS,
    MODELS,
    METRICS,
    ANSWERS,
)


def _score_requests_from_store(store: Snapshot, requests: DataFrame) -> DataFrame:
    label = F.when(F.col("status") == "ok", F.col("label")).alias("label")
    return score_from_stored_days(requests, store, load_model(store)).select(
        *REQUEST_COLUMNS, "status", label, "probability", "prediction", "verdict"
    )


def run_end_to_end(
    store: Store,
    files: DataFrame,
    utilization: DataFrame,
    interruptions: DataFrame,
    requests: DataFrame,
    target: Target = Target(),
    training: TrainingConfig = TrainingConfig(),
    run_id: str | None = None,
) -> DataFrame:
    """Build the labelled table, train a model on it and return the scored requests.

    A call with the same `run_id` and settings as the previous run resumes it and skips completed
    stages. Any other call starts from scratch. Without an id, only an incomplete run is resumed.
    """
    run_key = repr((run_id, target, training))
    snapshot = store.snapshot()
    if snapshot.notes.get("run") != run_key or (not run_id and snapshot.has(ANSWERS)):
        logger.info("building the labelled table")
        with store.commit() as commit:
            commit.pin(LABELLING_JOB, "end-to-end")
            commit.drop(*_OUTPUT_TABLES)
            commit.notes["run"] = run_key
            merge_arrivals(commit, files, utilization, interruptions, target)
    if not store.snapshot().has(MODELS):
        logger.info("training the model")
        train_model(
            store,
            store.read(TRAINING_TABLE),
            training,
            horizon_days=target.horizon_days,
        )
    if not store.snapshot().has(ANSWERS):
        logger.info("answering the requests")
        with store.commit() as commit:
            commit.replace(ANSWERS, _score_requests_from_store(commit, requests))
    return store.read(ANSWERS)
