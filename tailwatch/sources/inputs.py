"""Batch and streaming readers for the six input tables, with schema validation."""

from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tailwatch.errors import TailwatchError
from tailwatch.sources.filesystem import Folder, escape_glob
from tailwatch.sources.schemas import FILE_SCHEMAS, conform_to_schema

# Limits how much data a micro-batch reads, and therefore caches, when a stream has a backlog.
MAX_BATCH_BYTES = 64 * 2**30


def read_table(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Read a Parquet file or folder and conform it to the input table's schema."""
    try:
        return conform_to_schema(spark.read.parquet(path), table)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise TailwatchError(f"{table}: {path} does not exist") from error
        raise


def file_stream_reader(spark: SparkSession, max_batch_bytes: int) -> DataStreamReader:
    """Create a stream reader that picks up all new files in size-limited micro-batches."""
    # By default, Spark skips files modified more than a week before the newest file it has seen.
    return spark.readStream.options(
        maxBytesPerTrigger=max_batch_bytes, maxFileAge="36500d"
    )


def read_stream(
    spark: SparkSession, table: str, path: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream an input table from a Parquet landing folder or a single Parquet file."""
    if Folder(spark, path).is_file():
        # Spark only accepts a single file as a streaming source if its path is a glob pattern.
        folder, separator, file_name = path.rpartition("/")
        path = f"{escape_glob(folder)}{separator}{{{escape_glob(file_name)}}}"
    reader = file_stream_reader(spark, max_batch_bytes).schema(FILE_SCHEMAS[table])
    return conform_to_schema(reader.parquet(path), table)


class Inputs:
    """Input tables stored as `<name>.parquet` in one folder. Tables are loaded lazily."""

    def __init__(
        self, spark: SparkSession, folder: str, max_batch_bytes: int = MAX_BATCH_BYTES
    ):
        self.spark = spark
        self.folder = folder
        self.max_batch_bytes = max_batch_bytes

    def path(self, table: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read a table as a batch DataFrame."""
        return read_table(self.spark, table, self.path(table))

    def stream(self, table: str) -> DataFrame:
        """Read a table as a streaming DataFrame."""
        return read_stream(self.spark, table, self.path(table), self.max_batch_bytes)

    @cached_property
    def files(self) -> DataFrame:
        """One row per delivered sensor file, with its full text content."""
        return self.read("sensor_files")

    @cached_property
    def utilization(self) -> DataFrame:
        """One row per warehouse load of an aircraft-day's KPIs."""
        return self.read("aircraft_utilization")

    @cached_property
    def interruptions(self) -> DataFrame:
        """One row per report in the maintenance log."""
        return self.read("operation_interruptions")

    @cached_property
    def requests(self) -> DataFrame:
        """One row per delivery of a scoring request for an aircraft-day."""
        return self.read("scoring_requests")

    @cached_property
    def labeled_days(self) -> DataFrame:
        """The labelled history used for model training."""
        return self.read("labeled_days")

    @cached_property
    def models(self) -> DataFrame:
        """One row per saved decision tree."""
        return self.read("tree_models")
