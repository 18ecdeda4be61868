"""Streaming jobs that ingest and aggregate incoming sensor files."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tailwatch.frames import cached, semi_join_wide_rows, union_all
from tailwatch.functions.days import to_calendar_date
from tailwatch.functions.numbers import (
    mean_from_totals,
    merge_totals_aggs,
    reading_totals_aggs,
)
from tailwatch.functions.parsing import base_name, content_digest, parse_filename_date
from tailwatch.jobs.archive import write_parsed_lines
from tailwatch.operators.readings import (
    READING_COLUMNS,
    parse_readings,
    totals_and_exceptions,
)
from tailwatch.settings import KEY_COLUMNS
from tailwatch.sources.store import Commit, Store, Table
from tailwatch.streaming.sink import start_committing

SEEN_DELIVERIES = Table("seen_deliveries", "name_day", spread_by="file_path")
LIVE_MEANS = Table("live_means", "timeid", bucket_by="aircraftid", n_buckets=4)
CLOSED_DAYS = Table("closed_days", "timeid")
LATE_READINGS = Table("late_readings")


def start_sensor_ingest(
    store: Store, files_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append incoming files to the `readings` table, skipping duplicate deliveries.

    Files are deduplicated by base name and content digest. Seen deliveries are partitioned by the
    date in the file name, so the lookup reads one weekly partition however late a duplicate is.

    Each micro-batch is scanned twice: once for digests and once for lines. File contents are not
    cached because they would take several times the space of the compressed source.
    """
    dedup_keys = ["file_name", "digest"]
    digest = content_digest("content").alias("digest")
    path_columns = {
        "file_name": base_name("file_path"),
        "name_day": parse_filename_date("file_path"),
    }

    def process_batch(commit: Commit, batch_df: DataFrame) -> None:
        with cached(batch_df.select("file_path", digest)) as digests_df:
            deliveries_df = digests_df.withColumns(path_columns)
            unseen_df = deliveries_df.groupBy(*dedup_keys, "name_day").agg(
                F.min("file_path").alias("file_path")
            )
            if commit.has(SEEN_DELIVERIES):
                seen_df = commit.read(
                    SEEN_DELIVERIES, SEEN_DELIVERIES.periods_of(deliveries_df)
                )
                unseen_df = unseen_df.join(seen_df, dedup_keys, "left_anti")
            commit.append(SEEN_DELIVERIES, unseen_df)
            new_deliveries_df = commit.added(SEEN_DELIVERIES)
            write_parsed_lines(
                commit,
                semi_join_wide_rows(
                    batch_df, new_deliveries_df, "file_path", narrow=digests_df
                ),
            )

    return start_committing(
        store, files_df.select("file_path", "content"), process_batch, every
    )


def _merge_daily_means(stored: DataFrame, arrivals: DataFrame) -> DataFrame:
    return (
        union_all([stored, arrivals])
        .groupBy(KEY_COLUMNS)
        .agg(*merge_totals_aggs(), F.max("last_arrival").alias("last_arrival"))
        .withColumn("sensor_avg", mean_from_totals())
    )


def start_daily_means(
    store: Store,
    files_df: DataFrame,
    every: str | None = None,
    n_buckets: int = LIVE_MEANS.n_buckets,
) -> StreamingQuery:
    """Incrementally update the mean for each aircraft-day in `live_means`.

    The running totals in the table are the only state. Each micro-batch rewrites only the affected
    weeks and aircraft buckets, so use more buckets for a larger fleet.
    """
    table = replace(LIVE_MEANS, n_buckets=n_buckets)
    aggs = *reading_totals_aggs(F.col("value")), F.max("arrived_at").alias(
        "last_arrival"
    )

    def process_batch(commit: Commit, batch_df: DataFrame) -> None:
        commit.pin("n_buckets", n_buckets)
        commit.merge(
            table,
            parse_readings(batch_df).groupBy(KEY_COLUMNS).agg(*aggs),
            _merge_daily_means,
        )

    return start_committing(store, files_df, process_batch, every)


def _merge_closed_days(stored: DataFrame, arrivals: DataFrame) -> DataFrame:
    return (
        union_all([stored, arrivals])
        .groupBy(KEY_COLUMNS)
        .agg(*merge_totals_aggs(), F.sum("n_late").alias("n_late"))
        .fillna(0, ["n_readings", "n_late"])
        .withColumn("sensor_avg", mean_from_totals())
    )


def start_closed_days(
    store: Store, files_df: DataFrame, grace_days: int = 2, every: str | None = None
) -> StreamingQuery:
    """Maintain daily means in `closed_days`, finalizing each one `grace_days` after its date.

    Late readings are counted in `n_late` and appended to `late_readings`. Lateness is based on
    each file's arrival time, because a watermark would make it depend on micro-batch boundaries.
    """
    is_late = to_calendar_date("arrived_at") > F.date_add("timeid", grace_days)
    columns = [*READING_COLUMNS, "arrived_at"]

    def process_batch(commit: Commit, batch_df: DataFrame) -> None:
        with totals_and_exceptions(batch_df, is_late, columns) as (
            on_time_totals_df,
            late_df,
        ):
            commit.append(LATE_READINGS, late_df.hint("rebalance"))
            late_counts_df = late_df.groupBy(KEY_COLUMNS).agg(
                F.count("*").alias("n_late")
            )
            commit.merge(
                CLOSED_DAYS,
                union_all([on_time_totals_df, late_counts_df]),
                _merge_closed_days,
            )

    return start_committing(
        store, parse_readings(files_df).select(columns), process_batch, every
    )
