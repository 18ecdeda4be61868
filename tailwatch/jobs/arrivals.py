"""Track the processed rows of each incremental source and find the unprocessed ones."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tailwatch.frames import cached, fine_scans, union_all
from tailwatch.functions.days import timestamp_ntz_literal
from tailwatch.sources.store import Commit, Table

PROCESSED_ROWS = Table("rows_read")

_MAX_BROADCAST_IDS = 500_000


@dataclass(frozen=True)
class IncrementalSource:
    """A source with its arrival timestamp column (`stamp`) and key columns (`identity`)."""

    name: str
    rows: DataFrame
    stamp: str
    identity: Sequence[str]

    def arrival(self) -> Column:
        """Return the arrival timestamp as wall-clock time."""
        return F.col(self.stamp).cast("timestamp_ntz")

    def row_id(self) -> Column:
        """Return a 16-byte hash that identifies a row across all sources."""
        arrival_ts = F.col(self.stamp).cast("string").alias(self.name)
        return F.unhex(F.md5(F.to_json(F.struct(arrival_ts, *self.identity)))).alias(
            "row_id"
        )

    def row_ids(self) -> DataFrame:
        """Return the `source`, `stamp` and `row_id` of every row."""
        source = F.lit(self.name).alias("source")
        arrival_ts = self.arrival().alias("stamp")
        return self.rows.select(source, arrival_ts, self.row_id())

    def unread(self, ids_df: DataFrame, bounds: Row | None) -> DataFrame:
        """Return the unprocessed rows in `ids_df`, given this source's `_get_arrival_bounds` row.

        Rows past the high-water mark (the latest processed timestamp) are always new, so a filter
        finds them without a shuffle. Only backdated rows and rows with a null timestamp have to be
        looked up by id.
        """
        if bounds is None:
            return self.rows.limit(0)
        min_ts, max_ts, high_water_mark = (
            F.lit(bounds[name]).cast("timestamp_ntz")
            for name in ("first", "last", "last_read")
        )

        def needs_id_lookup(arrival_ts: Column) -> Column:
            return arrival_ts.isNull() | arrival_ts.between(min_ts, high_water_mark)

        arrival_ts = self.arrival()
        new_df = self.rows.where(
            (high_water_mark.isNull() | (arrival_ts > high_water_mark))
            & (arrival_ts <= max_ts)
        )
        lookup_df = ids_df.where(
            (F.col("source") == self.name) & needs_id_lookup(F.col("stamp"))
        )
        n_lookup_ids = lookup_df.count() if bounds.has_doubtful else 0
        if not n_lookup_ids:
            return new_df
        lookup_ids_df = lookup_df.select("row_id")
        lookup_ids_df = (
            F.broadcast(lookup_ids_df)
            if n_lookup_ids <= _MAX_BROADCAST_IDS
            else lookup_ids_df
        )
        candidates_df = self.rows.where(needs_id_lookup(arrival_ts)).select(
            "*", self.row_id()
        )
        return new_df.unionByName(
            candidates_df.join(lookup_ids_df, "row_id", "left_semi").drop("row_id")
        )


def _collapse_processed_rows(ids_df: DataFrame, processed_df: DataFrame) -> DataFrame:
    """Collapse processed rows into one per source, with their latest timestamp and a null id."""
    flagged_df = ids_df.join(
        processed_df.withColumn("was_read", F.lit(True)), "row_id", "left"
    )
    unprocessed_id = F.when(F.isnull("was_read"), F.col("row_id")).alias("row_id")
    return flagged_df.groupBy("source", unprocessed_id).agg(
        F.max("stamp").alias("stamp")
    )


def _get_arrival_bounds(ids_df: DataFrame) -> dict[str, Row]:
    """Return the timestamp bounds of each source that has unprocessed rows.

    `first` and `last` span the unprocessed rows, and `last_read` is the high-water mark.
    """
    arrival_ts = F.col("stamp")
    is_unprocessed = F.isnotnull("row_id")
    min_ts = F.min(F.when(is_unprocessed, arrival_ts))
    high_water_mark = F.max(F.when(~is_unprocessed, arrival_ts))
    bounds_df = ids_df.groupBy("source").agg(
        F.count("row_id").alias("n_unread"),
        min_ts.cast("string").alias("first"),
        F.max(F.when(is_unprocessed, arrival_ts)).cast("string").alias("last"),
        high_water_mark.cast("string").alias("last_read"),
        (
            F.bool_or(is_unprocessed & arrival_ts.isNull())
            | (min_ts <= high_water_mark)
        ).alias("has_doubtful"),
    )
    return {row.source: row for row in bounds_df.collect() if row.n_unread}


@contextmanager
def take_arrivals(
    commit: Commit, feeds: Sequence[IncrementalSource], until: datetime | None = None
) -> Iterator[tuple[list[DataFrame], bool]]:
    """Yield each feed's unprocessed rows that arrived before `until`, and whether there are any.

    Rows count as processed once the commit is published. They are tracked by id, so backdated rows
    are detected and old rows can be purged from a source. The content of already processed files
    is not read. Each feed must return the same rows for the duration of the context, as files and
    materialized extracts do.
    """
    ids_df = union_all(feed.row_ids() for feed in feeds)
    if until is not None:
        ids_df = ids_df.where(F.col("stamp") < timestamp_ntz_literal(until))
    if commit.has(PROCESSED_ROWS):
        ids_df = _collapse_processed_rows(ids_df, commit.read(PROCESSED_ROWS))
    with cached(ids_df):
        bounds = _get_arrival_bounds(ids_df)
        unprocessed_df = ids_df.where(F.isnotnull("row_id"))
        if bounds or not commit.has(PROCESSED_ROWS):
            commit.append(PROCESSED_ROWS, unprocessed_df.select("row_id"))
        with fine_scans(commit.spark):
            yield [
                feed.unread(unprocessed_df, bounds.get(feed.name)) for feed in feeds
            ], bool(bounds)
