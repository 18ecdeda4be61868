"""Streaming jobs that score incoming requests and sensor files with a stored model."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tailwatch.frames import cached, union_all
from tailwatch.functions.days import timestamp_ntz_literal
from tailwatch.functions.numbers import (
    TOTALS_COLUMNS,
    mean_from_totals,
    merge_totals_aggs,
)
from tailwatch.jobs.corrections import CURRENT_KPIS
from tailwatch.models.registry import Model
from tailwatch.models.scoring import score
from tailwatch.models.tree import Tree
from tailwatch.operators.kpis import current_kpis
from tailwatch.operators.readings import daily_means, compute_daily_totals
from tailwatch.operators.requests import (
    ANSWER_COLUMNS,
    score_requests,
    attach_features,
    parse_requests,
)
from tailwatch.settings import FEATURE_COLUMNS, HORIZON_DAYS, KEY_COLUMNS, KPI_COLUMNS
from tailwatch.sources.store import Commit, Store, Table
from tailwatch.streaming.sink import start_committing

DAY_FEATURES = Table("day_features", "timeid")
# A retried request has the same `requested_at`, so deduplication only needs that week's partition.
STREAMED_ANSWERS = Table("answers", "requested_at", spread_by="request_id")
FLEET_STATUS = Table("fleet_status", bucket_by="aircraftid", n_buckets=16)

# Models keyed by activation time, in chronological order. The first also serves earlier requests.
ModelTimeline = dict[str, Model]
# Takes the weeks requested in a batch; returns their aircraft-day features and the model timeline.
ScoringContextLoader = Callable[[list[str]], tuple[DataFrame, ModelTimeline]]


def _score_with_model_timeline(
    requests_df: DataFrame, features_df: DataFrame, timeline: ModelTimeline
) -> DataFrame:
    """Score each request with the model that was active at its `requested_at` time."""
    models = list(timeline.values())
    cutover_times = list(timeline)[1:]
    cutover_flags = [
        F.when(F.col("requested_at") >= timestamp_ntz_literal(t), 1).otherwise(0)
        for t in cutover_times
    ]
    model_index = F.aggregate(
        F.array(F.lit(0), *cutover_flags), F.lit(0), lambda acc, x: acc + x
    )
    used_indices = (
        [row[0] for row in requests_df.select(model_index).distinct().collect()]
        if cutover_times
        else []
    )
    return union_all(
        score_requests(
            attach_features(requests_df.where(model_index == i), features_df), models[i]
        ).select(
            *ANSWER_COLUMNS,
            "requested_at",
            F.lit(models[i].model_id).cast("long").alias("model_id"),
        )
        for i in used_indices or [0]
    )


def start_scoring_stream(
    store: Store,
    requests_df: DataFrame,
    load_context: ScoringContextLoader,
    every: str | None = None,
) -> StreamingQuery:
    """Append one result per request to `answers`, calling `load_context` for each micro-batch."""

    def process_batch(commit: Commit, batch_df: DataFrame) -> None:
        with cached(parse_requests(batch_df, keep=["requested_at"])) as pending_df:
            features_df, timeline = load_context(DAY_FEATURES.periods_of(pending_df))
            if commit.has(STREAMED_ANSWERS):
                answered_df = commit.read(
                    STREAMED_ANSWERS, STREAMED_ANSWERS.periods_of(pending_df)
                )
                pending_df = pending_df.join(answered_df, "request_id", "left_anti")
            commit.append(
                STREAMED_ANSWERS,
                _score_with_model_timeline(pending_df, features_df, timeline),
            )

    return start_committing(store, requests_df, process_batch, every)


def start_request_scoring(
    store: Store,
    requests_df: DataFrame,
    files: DataFrame,
    utilization: DataFrame,
    model: Model,
    every: str | None = None,
) -> StreamingQuery:
    """Score a stream of requests using features from static sensor files and KPIs.

    Features are materialized once at startup; each micro-batch reads only the weeks it needs.
    """
    features_df = daily_means(files).join(
        current_kpis(utilization), KEY_COLUMNS, "full"
    )
    with store.commit() as setup_commit:
        setup_commit.replace(
            DAY_FEATURES, features_df.select(*KEY_COLUMNS, *FEATURE_COLUMNS)
        )
    return start_scoring_stream(
        store,
        requests_df,
        lambda weeks: (setup_commit.read(DAY_FEATURES, weeks), {"": model}),
        every,
    )


def _build_fleet_status(daily_df: DataFrame, tree: Tree, recent_days: int) -> DataFrame:
    """Merge and score partial aircraft-day aggregates, returning one status row per aircraft."""
    # KPIs are reloaded at each startup, so prefer those from the new row over the stored ones.
    merged_df = daily_df.groupBy(KEY_COLUMNS).agg(
        *merge_totals_aggs(), F.max_by("kpis", "is_new").alias("kpis")
    )
    age_days = F.datediff(
        F.max("timeid").over(Window.partitionBy("aircraftid")), "timeid"
    )
    recent_df = (
        merged_df.withColumn("age", age_days)
        .where(F.col("age") < recent_days)
        .select("*", "kpis.*", mean_from_totals().alias("sensor_avg"))
    )
    latest_day_columns = ["sensor_avg", "probability", "prediction"]
    return (
        score(recent_df, tree)
        .groupBy("aircraftid")
        .agg(
            F.max("timeid").alias("timeid"),
            *[F.max_by(name, "timeid").alias(name) for name in latest_day_columns],
            F.count_if(F.col("prediction") == 1).alias("n_recent_alerts"),
            F.collect_list(F.struct("timeid", *TOTALS_COLUMNS, "kpis")).alias(
                "recent_days"
            ),
        )
    )


def start_fleet_status(
    store: Store,
    files: DataFrame,
    utilization: DataFrame,
    model: Model,
    recent_days: int = HORIZON_DAYS,
    every: str | None = None,
    n_buckets: int = FLEET_STATUS.n_buckets,
) -> StreamingQuery:
    """Maintain each aircraft's latest prediction and recent alert count in `fleet_status`.

    An aircraft's latest sample date never decreases, so days that leave its recent window can be
    evicted. The only state is the daily totals within that window, stored in the aircraft's row.
    Each micro-batch reads and rewrites only the buckets of the aircraft it contains.
    """
    table = replace(FLEET_STATUS, n_buckets=n_buckets)
    with store.commit() as setup_commit:
        setup_commit.pin("n_buckets", n_buckets)
        setup_commit.replace(CURRENT_KPIS, current_kpis(utilization))

    def process_batch(commit: Commit, batch_df: DataFrame) -> None:
        with cached(compute_daily_totals(batch_df)) as totals_df:
            kpis_df = commit.read(CURRENT_KPIS, CURRENT_KPIS.periods_of(totals_df))
            daily_df = totals_df.join(kpis_df, KEY_COLUMNS).select(
                *KEY_COLUMNS,
                *TOTALS_COLUMNS,
                F.struct(*KPI_COLUMNS).alias("kpis"),
                F.lit(True).alias("is_new"),
            )
            if commit.has(table):
                existing_status_df = commit.read(table, table.periods_of(totals_df))
                affected_df = existing_status_df.join(
                    totals_df, "aircraftid", "left_semi"
                )
                existing_daily_df = affected_df.select(
                    "aircraftid", F.inline("recent_days")
                )
                daily_df = daily_df.unionByName(
                    existing_daily_df.withColumn("is_new", F.lit(False))
                )
            status_df = _build_fleet_status(daily_df, model.tree, recent_days)
            commit.upsert(table, status_df, ["aircraftid"])

    return start_committing(store, files, process_batch, every)
