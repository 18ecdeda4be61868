"""Versioned Parquet storage for job output, with atomic multi-table commits.

Spark's overwrite mode deletes the old output before the new output is complete. Jobs instead write
to new Parquet folders, then publish a small numbered manifest under `_commits` that lists the
folders of each table. A job that fails before committing publishes nothing, so readers and
restarted jobs always see the last committed state. A store supports one writer at a time.
"""

import json
import logging
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tailwatch.errors import StoreError
from tailwatch.frames import cached
from tailwatch.sources.filesystem import Folder, escape_glob

logger = logging.getLogger(__name__)

_COMMITS_DIR = "_commits"
_PERIOD_COLUMN = "period"
_UNDATED_PERIOD = "undated"
# Weeks outside this range share one partition, so mistyped dates do not each create a folder.
_EXPECTED_YEAR_RANGE = 1990, 2099
_WRITERS_PER_PERIOD = 4
# Number of same-tier folders in a partition that triggers compaction. The compacted folder's name
# has one more suffix character than its inputs, which records its tier.
_FOLDERS_PER_COMPACTION = 16
_COMPACTED_SUFFIX = "j"
_DATA_FOLDER_PATTERN = re.compile(rf"\d{{8}}-[0-9a-f]{{12}}{_COMPACTED_SUFFIX}*")


@dataclass(frozen=True)
class Table:
    """A table's name and partitioning scheme.

    With `date_column`, the table has weekly or daily partitions ("periods"), named by start date.
    Updates then read and rewrite only the affected partitions. If rows may be skewed toward one
    day, set `spread_by` to a column that distributes each partition's writes across several tasks.
    With `bucket_by`, each partition is split into `n_buckets` partitions by that column's hash.
    """

    name: str
    date_column: str | None = None
    daily: bool = False
    spread_by: str | None = None
    bucket_by: str | None = None
    n_buckets: int = 1

    def period(self) -> Column:
        """Return the expression for a row's partition value."""
        if self.bucket_by is None:
            return self._dates()
        bucket = F.pmod(F.hash(self.bucket_by), F.lit(self.n_buckets))
        return F.concat_ws("_", self._dates(), bucket)

    def _dates(self) -> Column:
        if self.date_column is None:
            return F.lit(_UNDATED_PERIOD)
        day = F.col(self.date_column).cast("date")
        is_in_range = F.year(day).between(*_EXPECTED_YEAR_RANGE)
        week = F.when(is_in_range, F.trunc(day, "week").cast("string")).when(
            ~is_in_range, "far"
        )
        period_start = day if self.daily else week
        return F.coalesce(period_start.cast("string"), F.lit(_UNDATED_PERIOD))

    def periods_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition values of `df`. The date range bounds the result size."""
        return [row[0] for row in df.select(self.period()).distinct().collect()]


def _list_period_folders(root: Folder, data_folder: str) -> dict[str, str]:
    prefix = f"{_PERIOD_COLUMN}="
    names = [name for name in root.names_in(data_folder) if name.startswith(prefix)]
    return {name.removeprefix(prefix): f"{data_folder}/{name}" for name in names}


class Snapshot:
    """A store's tables at a given version, with job-defined metadata in `notes`."""

    def __init__(self, store: "Store", version: int, tables: dict, notes: dict):
        self.spark = store.spark
        self.version = version
        self.notes = notes
        self._folder = store.folder
        self._tables = tables

    def table_names(self) -> list[str]:
        """Return all table names, sorted."""
        return sorted(self._tables)

    def has(self, table: Table) -> bool:
        """Return whether the table exists, even if it is empty."""
        return table.name in self._tables

    def periods(self, table: Table) -> list[str]:
        """Return the table's stored partition values, sorted."""
        return sorted(self._periods(table))

    def folders(self, table: Table, periods: Iterable[str] | None = None) -> list[str]:
        """Return the folders of a table or selected partitions, readable by any Parquet tool."""
        stored = self._periods(table)
        selected = stored if periods is None else set(periods) & set(stored)
        return [
            self._folder.path(name)
            for period in sorted(selected)
            for name in stored[period]
        ]

    def read(self, table: Table, periods: Iterable[str] | None = None) -> DataFrame:
        """Read a table, optionally limited to the given partitions."""
        return self._scan(table, self.folders(table, periods))

    def _periods(self, table: Table) -> dict[str, list[str]]:
        if not self.has(table):
            raise StoreError(f"{self._folder.root} holds no table named {table.name}")
        return self._tables[table.name]["periods"]

    def _scan(self, table: Table, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(self._tables[table.name]["schema"])
        return self.spark.read.schema(schema).parquet(*map(escape_glob, folders))


class Commit(Snapshot):
    """An open transaction. Its writes are visible only to its own reads until it is published."""

    def __init__(self, store: "Store", version: int, tables: dict, notes: dict):
        super().__init__(store, version, tables, notes)
        self._written: set[str] = set()

    def replace(
        self, table: Table, df: DataFrame, periods: Iterable[str] | None = None
    ) -> None:
        """Overwrite a table, or only the given partitions, with `df`."""
        period_folders = self._write(table, df)
        if periods is None:
            self.drop(table)
        elif self.has(table):
            for period in periods:
                self._periods(table).pop(period, None)
        self._register(table, df.schema, period_folders)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to a table."""
        self._register(table, df.schema, self._write(table, df))

    def append_routed(
        self,
        df: DataFrame,
        dated: tuple[Table, list[str]],
        undated: tuple[Table, list[str]],
    ) -> None:
        """Append rows with a date to `dated` and all other rows to `undated` in a single write.

        Each target is a tuple of the table and the columns in its schema.
        """
        period_folders = self._write(dated[0], df)
        undated_folders = (
            {_UNDATED_PERIOD: period_folders.pop(_UNDATED_PERIOD)}
            if _UNDATED_PERIOD in period_folders
            else {}
        )
        for (table, columns), folders in (
            (dated, period_folders),
            (undated, undated_folders),
        ):
            self._register(table, df.select(columns).schema, folders)

    def merge(
        self,
        table: Table,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> list[str]:
        """Overwrite the affected partitions with `merge_fn(existing_df, updates_df)`.

        Return the affected partition values.
        """
        if not self.has(table):
            self.replace(table, merge_fn(updates_df.limit(0), updates_df))
            return list(self._periods(table))
        with cached(updates_df):
            periods = table.periods_of(updates_df)
            if periods:
                self.replace(
                    table, merge_fn(self.read(table, periods), updates_df), periods
                )
        return periods

    def upsert(self, table: Table, df: DataFrame, key_columns: list[str]) -> None:
        """Insert rows, replacing existing rows with the same key."""
        self.merge(
            table,
            df,
            lambda existing_df, updates_df: updates_df.unionByName(
                existing_df.join(
                    updates_df.select(key_columns), key_columns, "left_anti"
                )
            ),
        )

    def consolidate(self, table: Table) -> None:
        """Compact each partition that spans multiple folders into a single folder."""
        for period, folders in self._periods(table).items():
            if len(folders) > 1:
                df = self.read(table, [period]).hint("rebalance")
                folders[:] = self._write(Table(table.name), df).values()

    def join_small_appends(self) -> None:
        """Run tiered compaction so the folder count grows logarithmically with appends."""

        def get_tier(folder: str) -> int:
            return len(folder) - len(folder.rstrip(_COMPACTED_SUFFIX))

        for table in map(Table, self.table_names()):
            for folders in self._periods(table).values():
                while True:
                    tier_folders = [
                        name
                        for name in folders
                        if get_tier(name) == get_tier(folders[-1])
                    ]
                    if len(tier_folders) < _FOLDERS_PER_COMPACTION:
                        break
                    compacted_folder = self.new_folder(
                        table.name
                    ) + _COMPACTED_SUFFIX * (get_tier(folders[-1]) + 1)
                    df = self._scan(
                        table, [self._folder.path(name) for name in tier_folders]
                    )
                    df.hint("rebalance").write.parquet(
                        self._folder.path(compacted_folder)
                    )
                    folders[:] = [
                        *(name for name in folders if name not in tier_folders),
                        compacted_folder,
                    ]

    def drop(self, *tables: Table) -> None:
        """Remove tables from the manifest without deleting their data files."""
        for table in tables:
            self._tables.pop(table.name, None)

    def pin(self, name: str, value) -> None:
        """Record an immutable store setting, raising `StoreError` if the stored value differs."""
        if (pinned := self.notes.setdefault(name, value)) != value:
            raise StoreError(
                f"{self._folder.root} has {name} {pinned!r}, not {value!r}"
            )

    def added(self, table: Table) -> DataFrame:
        """Return the rows written to a table by this commit."""
        return self._scan(
            table, [path for path in self.folders(table) if path in self._written]
        )

    def new_folder(self, prefix: str) -> str:
        """Return a unique folder path relative to the store root.

        Record the path in `notes` if it is not part of a table, so it is not reported as unused.
        """
        return f"{prefix}/{self.version:08d}-{uuid.uuid4().hex[:12]}"

    def _write(self, table: Table, df: DataFrame) -> dict[str, str]:
        folder = self.new_folder(table.name)
        if table.date_column is None and table.bucket_by is None:
            df.write.parquet(self._folder.path(folder))
            return {_UNDATED_PERIOD: folder}
        writer_id = F.pmod(
            F.xxhash64(table.spread_by or F.lit(0)), F.lit(_WRITERS_PER_PERIOD)
        )
        # Rebalance so a small partition gets one file and a large one is split across tasks.
        rebalanced_df = (
            df.withColumns({_PERIOD_COLUMN: table.period(), "writer": writer_id})
            .hint("rebalance", _PERIOD_COLUMN, "writer")
            .drop("writer")
        )
        rebalanced_df.write.partitionBy(_PERIOD_COLUMN).parquet(
            self._folder.path(folder)
        )
        return _list_period_folders(self._folder, folder)

    def _register(
        self, table: Table, schema: StructType, period_folders: dict[str, str]
    ) -> None:
        entry = self._tables.setdefault(
            table.name, {"schema": schema.jsonValue(), "periods": {}}
        )
        for period, folder in period_folders.items():
            entry["periods"].setdefault(period, []).append(folder)
            self._written.add(self._folder.path(folder))


class Store:
    """The versioned output folder of a single job."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)
        self._last_seen = 0

    def version(self) -> int:
        """Return the latest version, or 0 if there are no commits.

        The last known version is cached to avoid listing the commit directory on every call.
        """
        version = self._last_seen
        if not self.folder.exists(self._commit_file(version)):
            name = self.folder.last_name_in(_COMMITS_DIR)
            version = int(name.removesuffix(".json")) if name else 0
        while self.folder.exists(self._commit_file(version + 1)):
            version += 1
        self._last_seen = version
        return version

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at the given version, defaulting to the latest."""
        version = self.version() if version is None else version
        return Snapshot(self, version, **self._state(version))

    def read(self, table: Table, periods: Iterable[str] | None = None) -> DataFrame:
        """Read the latest version of a table, optionally limited to the given partitions."""
        return self.snapshot().read(table, periods)

    @contextmanager
    def commit(self) -> Iterator[Commit]:
        """Open a transaction and publish its changes if the block exits without an exception."""
        base_version = self.version()
        state = self._state(base_version)
        commit = Commit(self, base_version + 1, **state)
        yield commit
        if state == self._state(base_version):
            return
        commit.join_small_appends()
        if not self.folder.publish_text(
            self._commit_file(base_version + 1), json.dumps(state)
        ):
            raise StoreError(
                f"another job has written to {self.folder.root} in the meantime"
            )
        logger.info("published version %d of %s", base_version + 1, self.folder.root)

    def unused_paths(self) -> list[str]:
        """Return old manifests and the folders referenced only by old or incomplete commits.

        The library never deletes output. A retention job may remove these while no job is running.
        """
        snapshot = self.snapshot()
        referenced_paths = {
            path
            for name in snapshot.table_names()
            for path in snapshot.folders(Table(name))
        }
        referenced_paths |= {
            self.folder.path(str(value)) for value in snapshot.notes.values()
        }
        candidates = [
            *self._written_folders(),
            *map(self._commit_file, range(1, snapshot.version)),
        ]
        return sorted(
            {self.folder.path(n) for n in candidates if self.folder.exists(n)}
            - referenced_paths
        )

    def _written_folders(self) -> Iterator[str]:
        for parent in self.folder.names_in(""):
            for name in filter(
                _DATA_FOLDER_PATTERN.fullmatch, self.folder.names_in(parent)
            ):
                folder = f"{parent}/{name}"
                yield from _list_period_folders(self.folder, folder).values() or [
                    folder
                ]

    def _state(self, version: int) -> dict:
        if version == 0:
            return {"tables": {}, "notes": {}}
        if not self.folder.exists(self._commit_file(version)):
            raise StoreError(f"{self.folder.root} has no version {version}")
        return json.loads(self.folder.read_text(self._commit_file(version)))

    @staticmethod
    def _commit_file(version: int) -> str:
        return f"{_COMMITS_DIR}/{version:08d}.json"
