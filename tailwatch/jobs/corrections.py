"""Upsert jobs for stored tables, where a correction replaces the record it supersedes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailwatch.frames import union_all
from tailwatch.functions.numbers import (
    TOTALS_COLUMNS,
    mean_from_totals,
    merge_totals_aggs,
    reading_totals_aggs,
)
from tailwatch.functions.parsing import base_name, parse_filename_date
from tailwatch.jobs.quarantine import REJECTED_KPIS
from tailwatch.operators.kpis import current_kpis, filter_incomplete_kpis
from tailwatch.operators.readings import parse_lines
from tailwatch.settings import KEY_COLUMNS
from tailwatch.sources.store import Snapshot, Store, Table

CURRENT_KPIS = Table("current_kpis", "timeid")
# The same quarantine table as REJECTED_KPIS, but partitioned for deduplicating against stored rows.
DISTINCT_REJECTED_KPIS = Table(REJECTED_KPIS.name, "timeid")

# Partitioned by the date in the base name, so a lookup by name reads only a few weekly partitions.
DELIVERIES = Table("deliveries", "name_day", spread_by="file_path")
FILE_DAYS = Table("file_days", "timeid", spread_by="file_path")
DAILY_MEANS = Table("daily_means", "timeid")


def upsert_kpis(store: Store, batch_df: DataFrame) -> DataFrame:
    """Upsert a warehouse batch into the current KPIs table and return the updated table.

    Idempotent and independent of batch order. Incomplete rows are deduplicated and quarantined.
    """
    with store.commit() as commit:
        commit.merge(
            CURRENT_KPIS,
            current_kpis(batch_df),
            lambda stored, updates: current_kpis(stored.unionByName(updates)),
        )
        commit.merge(
            DISTINCT_REJECTED_KPIS,
            filter_incomplete_kpis(batch_df),
            lambda stored, updates: stored.unionByName(updates).distinct(),
        )
    return commit.read(CURRENT_KPIS)


def _summarize_deliveries(batch_df: DataFrame) -> DataFrame:
    """Return one row per delivered file, even if empty, with daily totals in the `days` array."""
    is_valid = F.isnull("reason")
    daily_totals = F.when(
        F.isnotnull("timeid"), F.struct(*KEY_COLUMNS, *TOTALS_COLUMNS)
    )
    return (
        parse_lines(batch_df, keep_headers=True)
        .withColumn("timeid", F.when(is_valid, F.col("timeid")))
        .groupBy("file_path", "arrived_at", *KEY_COLUMNS)
        .agg(*reading_totals_aggs(F.col("value")))
        .groupBy("file_path", "arrived_at")
        .agg(F.collect_list(daily_totals).alias("days"))
    )


def _find_superseding_deliveries(store: Snapshot, batch_df: DataFrame) -> DataFrame:
    """Return the batch's latest delivery per base name, if it is newer than any stored one.

    The `replaces` column holds the superseded delivery, or null if there is none.
    """

    def get_latest_per_name(deliveries: DataFrame, alias: str) -> DataFrame:
        latest = F.max(F.struct("arrived_at", "file_path", "days"))
        return deliveries.groupBy(base_name("file_path").alias("name")).agg(
            latest.alias(alias)
        )

    partition_cols = {"name_day": parse_filename_date("file_path")}
    incoming_df = _summarize_deliveries(batch_df)
    existing_df = incoming_df.limit(0)
    if store.has(DELIVERIES):
        existing_df = store.read(
            DELIVERIES, DELIVERIES.periods_of(batch_df.withColumns(partition_cols))
        )
    return (
        get_latest_per_name(incoming_df, "offered")
        .join(get_latest_per_name(existing_df, "replaces"), "name", "left")
        .where(
            F.isnull("replaces")
            | (_delivery_sort_key("offered") > _delivery_sort_key("replaces"))
        )
        .select("offered.*", "replaces")
        .withColumns(partition_cols)
    )


def _delivery_sort_key(delivery_col: str) -> Column:
    return F.struct(f"{delivery_col}.arrived_at", f"{delivery_col}.file_path")


def _build_changeset(superseding_df: DataFrame) -> DataFrame:
    def explode_days(deliveries: DataFrame, is_delete: bool) -> DataFrame:
        return deliveries.select(
            "file_path", F.inline("days"), F.lit(is_delete).alias("withdrawn")
        )

    return explode_days(superseding_df, False).unionByName(
        explode_days(superseding_df.select("replaces.*"), True)
    )


def _apply_changeset(stored: DataFrame, changes: DataFrame) -> DataFrame:
    is_delete = F.col("withdrawn")
    unchanged_df = stored.join(
        changes.where(is_delete).select("file_path"), "file_path", "left_anti"
    )
    return union_all([changes.where(~is_delete), unchanged_df]).drop("withdrawn")


def merge_sensor_files(store: Store, batch_df: DataFrame) -> DataFrame:
    """Merge a batch of flight files into the daily means table and return the updated table.

    Files are deduplicated by base name: the latest arrival is kept, even if it is empty, and ties
    go to the greatest path. `file_days` stores each kept file's contribution, so a superseded file
    is retracted exactly, without rereading it or subtracting from a sum. Idempotent and
    independent of batch order.
    """
    with store.commit() as commit:
        commit.append(DELIVERIES, _find_superseding_deliveries(commit, batch_df))
        affected_weeks = commit.merge(
            FILE_DAYS, _build_changeset(commit.added(DELIVERIES)), _apply_changeset
        )
        means_df = (
            commit.read(FILE_DAYS, affected_weeks)
            .groupBy(KEY_COLUMNS)
            .agg(F.count("*").alias("n_files"), *merge_totals_aggs())
            .select(
                *KEY_COLUMNS,
                "n_files",
                "n_readings",
                mean_from_totals().alias("sensor_avg"),
            )
        )
        commit.replace(DAILY_MEANS, means_df, affected_weeks)
    return commit.read(DAILY_MEANS)
