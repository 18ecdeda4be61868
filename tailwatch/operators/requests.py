"""Parse, score and replay maintenance prediction requests for a given aircraft and day."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailwatch.frames import evaluate_once, create_local_df, union_all
from tailwatch.functions.days import epoch_minutes
from tailwatch.functions.numbers import (
    TOTALS_COLUMNS,
    mean_from_totals,
    merge_totals_aggs,
    reading_totals_aggs,
)
from tailwatch.functions.parsing import parse_aircraft_id, parse_day
from tailwatch.models.registry import Model
from tailwatch.models.scoring import score
from tailwatch.models.tree import Tree
from tailwatch.operators.kpis import (
    filter_complete_kpis,
    current_kpis,
    kpi_version,
    unpack_kpi_version,
)
from tailwatch.operators.readings import totals_to_means, parse_readings
from tailwatch.settings import FEATURE_COLUMNS, KEY_COLUMNS
from tailwatch.skew import salted_left_join, add_running_totals

# Verdict messages, in the wording that maintenance planners are used to.
MAINTENANCE_MESSAGE = (
    "Unscheduled maintenance predicted in the next {days} days for that flight."
)
NO_MAINTENANCE_MESSAGE = (
    "No maintenance predicted in the next {days} days for that flight."
)

REQUEST_COLUMNS = ["request_id", "aircraftid", "timeid"]
ANSWER_COLUMNS = [*REQUEST_COLUMNS, "status", "prediction", "verdict"]


def _parse_raw_requests(requests: DataFrame, *keep: Column | str) -> DataFrame:
    return requests.select(
        "request_id",
        F.trim("aircraftid").alias("aircraftid"),
        parse_day(F.trim("request_date")).alias("timeid"),
        *keep,
    )


def parse_requests(requests: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row per request with its aircraft-day key. Unparseable dates become null.

    Retries are exact duplicates and are removed. `keep` lists extra columns to pass through.
    """
    return _parse_raw_requests(requests, *keep).distinct()


def filter_sources_for_request(
    aircraft: str | None, day: str | None, files: DataFrame, utilization: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Filter the sources for one raw request, with predicate pushdown to file listings and databases.

    Files are filtered by aircraft only, because a file name does not reliably indicate which
    dates the file contains.
    """
    aircraft_id = F.trim(F.lit(aircraft))
    matches_request = (F.col("aircraftid") == aircraft_id) & (
        F.col("timeid") == parse_day(F.trim(F.lit(day)))
    )
    return files.where(
        parse_aircraft_id("file_path") == aircraft_id
    ), utilization.where(matches_request)


def _filter_to_requested_days(df: DataFrame, parsed_requests: DataFrame) -> DataFrame:
    # Safe to broadcast: request years have four digits, which bounds the number of distinct dates.
    return df.join(
        F.broadcast(parsed_requests.select("timeid").distinct()), "timeid", "left_semi"
    )


def _request_status() -> Column:
    no_sensor = F.isnull("sensor_avg")
    no_kpis = F.isnull("flighthours")
    return (
        F.when(F.isnull("timeid"), "invalid_date")
        .when(no_sensor & no_kpis, "no_record")
        .when(no_sensor, "no_sensor_data")
        .when(no_kpis, "no_kpi_data")
        .otherwise("ok")
    )


def attach_features(
    parsed_requests: DataFrame, *feature_tables: DataFrame
) -> DataFrame:
    """Left-join features to parsed requests by aircraft-day and add a `status`.

    Together, `feature_tables` must supply all four features, each with one row per aircraft-day.
    """
    return salted_left_join(
        parsed_requests, KEY_COLUMNS, feature_tables, spread_by=["request_id"]
    ).withColumn("status", _request_status())


def get_request_features(
    requests: DataFrame, files: DataFrame, utilization: DataFrame
) -> DataFrame:
    """Return each request with its `status` and the features available for its aircraft-day.

    Readings and KPI rows are filtered to the requested dates before aggregation.
    """
    parsed_requests = parse_requests(requests)
    totals = (
        _filter_to_requested_days(parse_readings(files), parsed_requests)
        .groupBy(KEY_COLUMNS)
        .agg(*reading_totals_aggs(F.col("value")))
    )
    kpis = current_kpis(_filter_to_requested_days(utilization, parsed_requests))
    enriched = attach_features(parsed_requests, totals_to_means(totals), kpis)
    return enriched.select(*REQUEST_COLUMNS, "status", *FEATURE_COLUMNS)


def _score_valid_requests(requests_with_features: DataFrame, tree: Tree) -> DataFrame:
    return score(requests_with_features, tree, only_if=F.col("status") == "ok")


def score_requests(requests_with_features: DataFrame, model: Model) -> DataFrame:
    """Add the model's scores and a `verdict`. They are null where a feature is missing."""
    positive_message = MAINTENANCE_MESSAGE.format(days=model.horizon_days)
    negative_message = NO_MAINTENANCE_MESSAGE.format(days=model.horizon_days)
    verdict = F.when(F.col("prediction") == 1, positive_message).when(
        F.col("prediction") == 0, negative_message
    )
    return _score_valid_requests(requests_with_features, model.tree).withColumn(
        "verdict", verdict
    )


def explain_predictions(requests_with_features: DataFrame, tree: Tree) -> DataFrame:
    """Return requests with status `ok`, with their features, prediction and decision `rule`."""
    spark = requests_with_features.sparkSession
    # Safe to broadcast: one row per leaf of a tree that is already in memory.
    rules = F.broadcast(
        create_local_df(spark, tree.rules().items(), "leaf_no int, rule string")
    )
    return (
        score(requests_with_features.where(F.col("status") == "ok"), tree)
        .join(rules, "leaf_no")
        .select(*REQUEST_COLUMNS, *FEATURE_COLUMNS, "probability", "prediction", "rule")
    )


def _point_in_time_features(
    parsed_requests: DataFrame, files: DataFrame, utilization: DataFrame
) -> DataFrame:
    """Return point-in-time and final reading totals and KPIs per aircraft-day and request time."""
    reading_totals = (
        _filter_to_requested_days(parse_readings(files), parsed_requests)
        .groupBy(*KEY_COLUMNS, F.col("arrived_at").alias("instant"))
        .agg(*reading_totals_aggs(F.col("value")))
    )
    kpi_loads = filter_complete_kpis(
        _filter_to_requested_days(utilization, parsed_requests)
    ).select(
        *KEY_COLUMNS, F.col("loaded_at").alias("instant"), kpi_version().alias("kpis")
    )
    request_times = parsed_requests.select(
        *KEY_COLUMNS, "instant", F.lit(True).alias("asked")
    ).dropna()
    timeline = (
        union_all([reading_totals, kpi_loads, request_times])
        .groupBy(*KEY_COLUMNS, "instant")
        .agg(
            *merge_totals_aggs(),
            F.max("kpis").alias("kpis"),
            F.max("asked").alias("asked"),
        )
    )
    # The timeline is read twice. The two reads share one parse of the files only if Spark pushes
    # the same filters into both, so block predicate pushdown on `instant`.
    timeline = evaluate_once(
        timeline.withColumnRenamed("instant", "at"),
        instant=F.col("at"),
        minute=epoch_minutes("at"),
    ).drop("at")
    return add_running_totals(
        timeline,
        KEY_COLUMNS,
        "instant",
        "minute",
        TOTALS_COLUMNS,
        ["kpis", "asked"],
        keep_if=F.col("total_asked"),
    ).where("asked")


def replay_requests(
    requests: DataFrame, files: DataFrame, utilization: DataFrame, tree: Tree
) -> DataFrame:
    """Score each request twice: with the data available at request time, and with all data.

    Data arrivals and requests are unioned into one timeline per aircraft-day. This avoids a
    many-to-many join, so cost scales with the sum of files and requests rather than their product.
    """
    parsed_requests = _parse_raw_requests(
        requests, F.col("requested_at").alias("instant")
    )
    snapshots = _point_in_time_features(parsed_requests, files, utilization)

    def score_with_prefix(df: DataFrame, prefix: str) -> DataFrame:
        features = {"sensor_avg": mean_from_totals(prefix)} | unpack_kpi_version(
            f"{prefix}kpis"
        )
        return _score_valid_requests(
            df.withColumns(features).withColumn("status", _request_status()), tree
        )

    enriched = salted_left_join(
        parsed_requests.distinct(),
        [*KEY_COLUMNS, "instant"],
        [snapshots],
        spread_by=["request_id"],
    )
    with_final_prediction = score_with_prefix(enriched, "total_").withColumnRenamed(
        "prediction", "final_prediction"
    )
    return score_with_prefix(with_final_prediction, "running_").select(
        "request_id",
        "status",
        F.when(F.col("status") == "ok", F.col("sensor_avg")).alias("sensor_avg"),
        "prediction",
        "final_prediction",
        (~F.equal_null("prediction", "final_prediction")).alias("changed"),
    )
