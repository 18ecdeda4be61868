"""Input tables with individually configured source locations."""

import os
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tailwatch.errors import TailwatchError
from tailwatch.settings import NAVIGATION_SUBSYSTEM
from tailwatch.sources import jdbc
from tailwatch.sources.inputs import MAX_BATCH_BYTES, Inputs
from tailwatch.sources.schemas import conform_to_schema
from tailwatch.sources.scratch import materialize
from tailwatch.sources.sensor_folder import read_sensor_folder, stream_sensor_folder
from tailwatch.sources.store import Store, Table

# Store tables that can be read as each input table, in order of preference.
_STORE_TABLE_NAMES = {
    "labeled_days": ("labeled_history", "training_table"),
    "aircraft_utilization": ("current_kpis",),
    "tree_models": ("tree_models",),
}
# Credentials come from the environment variables <prefix>_USER and <prefix>_PASSWORD.
_CREDENTIAL_ENV_PREFIXES = {
    "aircraft_utilization": "TAILWATCH_WAREHOUSE",
    "operation_interruptions": "TAILWATCH_MAINTENANCE",
}


class LocatedInputs(Inputs):
    """Inputs with per-table locations, falling back to `folder` for tables without one.

    A location is a Parquet path, another job's output folder, `csv:<folder>` for raw sensor files,
    or `jdbc:<address>#<table>`. JDBC reads of interruption reports are filtered to `subsystems`,
    unless it is `None`. With `extract_once`, each JDBC read is materialized so that all steps of a
    job see the same snapshot. Without it, filters can still be pushed down to the database.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None,
        locations: Mapping[str, str | None],
        subsystems: Sequence[str] | None = (NAVIGATION_SUBSYSTEM,),
        extract_once: bool = True,
        max_batch_bytes: int = MAX_BATCH_BYTES,
        jdbc_slices: int = jdbc.DatabaseTable.slices,
        jdbc_options: Mapping[str, str] | None = None,
    ):
        super().__init__(spark, folder, max_batch_bytes)
        self._locations = locations
        self._subsystems = subsystems
        self._extract_once = extract_once
        self._jdbc_settings = jdbc_slices, jdbc_options or {}

    def path(self, table: str) -> str:
        """Return the table's configured location, or its default path under `folder`."""
        if not (self._locations.get(table) or self.folder):
            raise TailwatchError(f"no location is given for {table}")
        return self._locations.get(table) or super().path(table)

    def read(self, table: str) -> DataFrame:
        """Read a table as a batch DataFrame, dispatching on its location type."""
        location = self.path(table)
        if location.startswith("jdbc:"):
            df = self._read_database(table, location)
            return materialize(df) if self._extract_once else df
        if location.startswith("csv:"):
            return conform_to_schema(
                read_sensor_folder(self.spark, location.removeprefix("csv:")), table
            )
        store = Store(self.spark, location)
        if store.folder.is_file() or store.version() == 0:
            return super().read(table)
        snapshot = store.snapshot()
        for store_table in map(Table, _STORE_TABLE_NAMES.get(table, ())):
            if snapshot.has(store_table):
                return conform_to_schema(snapshot.read(store_table), table)
        raise TailwatchError(f"{location} holds no table that can serve as {table}")

    def stream(self, table: str) -> DataFrame:
        """Stream a table from a folder of Parquet files or raw sensor files."""
        location = self.path(table)
        if location.startswith("jdbc:"):
            raise TailwatchError(f"{table} cannot be streamed from a database")
        if location.startswith("csv:"):
            folder = location.removeprefix("csv:")
            return conform_to_schema(
                stream_sensor_folder(self.spark, folder, self.max_batch_bytes), table
            )
        return super().stream(table)

    def _read_database(self, table: str, location: str) -> DataFrame:
        url, _, db_table_name = location.rpartition("#")
        if table not in _CREDENTIAL_ENV_PREFIXES:
            raise TailwatchError(f"{table} cannot be read from a database")
        if not url:
            raise TailwatchError(f"the address of {table} must end in #<table name>")
        user, password = (
            os.environ.get(f"{_CREDENTIAL_ENV_PREFIXES[table]}_{suffix}")
            for suffix in ("USER", "PASSWORD")
        )
        source = jdbc.DatabaseTable(
            url, db_table_name, user, password, *self._jdbc_settings
        )
        if table == "aircraft_utilization":
            return jdbc.read_utilization(self.spark, source)
        return jdbc.read_interruptions(self.spark, source, self._subsystems)
