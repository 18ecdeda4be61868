"""Ingest the sensor archive into a typed table, or compact it into fewer, larger files."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailwatch.errors import StoreError
from tailwatch.frames import semi_join_wide_rows, union_all
from tailwatch.functions.days import timestamp_ntz_literal
from tailwatch.functions.parsing import parse_aircraft_id
from tailwatch.jobs.quarantine import REJECTED_LINES
from tailwatch.operators.readings import READING_COLUMNS, REJECT_COLUMNS, parse_lines
from tailwatch.skew import repartition_with_salt
from tailwatch.sources.sensor_folder import TARGET_FILE_BYTES, write_sensor_folder
from tailwatch.sources.store import Commit, Snapshot, Store, Table

READINGS = Table("readings", "timeid", daily=True, spread_by="file_path")
LEDGER = Table("ledger")


def write_parsed_lines(commit: Commit, files_df: DataFrame) -> None:
    """Parse files in a single pass and append their readings and rejected lines to the store."""
    is_valid = F.isnull("reason")
    lines_df = parse_lines(files_df.select("file_path", "content")).withColumns(
        {
            "timeid": F.when(is_valid, F.col("timeid")),
            "line": F.when(~is_valid, F.col("line")),
        }
    )
    commit.append_routed(
        lines_df,
        dated=(READINGS, READING_COLUMNS),
        undated=(REJECTED_LINES, REJECT_COLUMNS),
    )


def load_readings_for_days(store: Store, days: Iterable[date]) -> DataFrame:
    """Load the readings for the given days without listing or opening other partitions."""
    return store.read(READINGS, [day.isoformat() for day in days])


def _find_new_files(snapshot: Snapshot, files_df: DataFrame) -> DataFrame | None:
    if not snapshot.has(LEDGER):
        return files_df
    ingested_df = snapshot.read(LEDGER).select("file_path")
    # Anti-join on paths first to get a lower bound on arrival time that limits the content scan.
    new_paths_df = files_df.select("file_path", "arrived_at").join(
        ingested_df, "file_path", "left_anti"
    )
    earliest_arrival = new_paths_df.agg(F.min("arrived_at").cast("string")).first()[0]
    if earliest_arrival is None:
        return None
    recent_df = files_df.where(
        F.col("arrived_at") >= timestamp_ntz_literal(earliest_arrival)
    )
    return semi_join_wide_rows(recent_df, new_paths_df, "file_path")


def _build_ledger_entries(
    files_df: DataFrame, readings_df: DataFrame, rejected_df: DataFrame
) -> DataFrame:
    input_dfs = [
        files_df.select("file_path"),
        readings_df.select("file_path", "timeid"),
        rejected_df.select("file_path", "reason"),
    ]
    return (
        union_all(input_dfs)
        .groupBy("file_path")
        .agg(
            parse_aircraft_id("file_path").alias("aircraftid"),
            F.count("timeid").alias("n_readings"),
            F.count("reason").alias("n_rejected"),
            F.min("timeid").alias("first_day"),
            F.max("timeid").alias("last_day"),
        )
    )


def ingest_archive(store: Store, files_df: DataFrame) -> DataFrame:
    """Ingest the files that are not yet in the ledger, and return the full ledger.

    Ledger counts are computed from the rows actually written. The ledger is committed atomically
    with the readings and rejected lines, so a restart can neither lose nor duplicate a line.
    """
    with store.commit() as commit:
        new_files_df = _find_new_files(commit, files_df)
        if new_files_df is not None:
            write_parsed_lines(commit, new_files_df)
            entries_df = _build_ledger_entries(
                new_files_df, commit.added(READINGS), commit.added(REJECTED_LINES)
            )
            commit.append(LEDGER, entries_df)
    return commit.read(LEDGER)


def compact_archive(
    store: Store, files_df: DataFrame, target_bytes: int = TARGET_FILE_BYTES
) -> str:
    """Compact the valid lines into a folder of large sensor files, and return its path.

    The new folder replaces the previous one only once it is fully written. Rejected lines go to a
    separate table. Flights are never split, so no aircraft's file count increases.
    """
    # Files with malformed names yield only rejected lines, so they need not be co-located.
    partition_key = F.coalesce(parse_aircraft_id("file_path"), "file_path").alias(
        "group"
    )
    partitioned_df = repartition_with_salt(
        files_df.select("file_path", "content", partition_key),
        "group",
        spread_by="file_path",
    )
    lines_df = parse_lines(partitioned_df.sortWithinPartitions("group", "file_path"))
    with store.commit() as commit:
        folder = commit.notes["sensor_folder"] = commit.new_folder("sensor_folder")
        rejected_df = write_sensor_folder(
            lines_df, store.folder.path(folder), target_bytes
        )
        commit.replace(REJECTED_LINES, rejected_df)
    return get_compacted_path(store)


def get_compacted_path(store: Store) -> str:
    """Return the path of the latest folder committed by `compact_archive`."""
    folder = store.snapshot().notes.get("sensor_folder")
    if folder is None:
        raise StoreError(f"{store.folder.root} holds no compacted sensor folder")
    return store.folder.path(folder)
