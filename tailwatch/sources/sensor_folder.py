"""Read and write sensor data as a folder of files instead of a table."""

import hashlib
import logging
import uuid
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tailwatch.errors import StoreError
from tailwatch.functions.parsing import base_name
from tailwatch.sources.filesystem import Folder
from tailwatch.sources.inputs import MAX_BATCH_BYTES, file_stream_reader
from tailwatch.sources.overlooked import (
    to_arrow_uri,
    list_skipped_files,
    read_skipped_files,
)
from tailwatch.sources.scratch import materialize

logger = logging.getLogger(__name__)

HEADER = b"ts;channel;value\n"
# Each file is read back as a single row, so keep it small relative to task memory.
TARGET_FILE_BYTES = 4 * 2**20

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
# Hadoop cannot open file names containing a colon or NUL. These names are percent-encoded and
# given this prefix on write, then decoded on read.
_ENCODED_NAME_PREFIX = "percent.encoded."


def _percent_decode(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def read_sensor_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read all files in a folder using the `sensor_files` table schema.

    `arrived_at` is the file's modification time and `recorder_id` is null. Filters on `file_path`
    prune files without opening them. Empty and hidden files are included; only the marker,
    checksum and temporary files left by writers are excluded.
    """
    files_df = _load_files(spark.read, folder)
    skipped_df = list_skipped_files(spark, folder)
    if not skipped_df.isEmpty():
        files_df = files_df.unionByName(read_skipped_files(skipped_df))
    return _to_sensor_files(files_df)


def stream_sensor_folder(
    spark: SparkSession, folder: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Streaming version of `read_sensor_folder`. Files must be fully written, then moved in.

    The stream cannot read empty or hidden files. A warning is logged if any exist at startup.
    """
    skipped_df = list_skipped_files(spark, folder)
    n_files, example_path = skipped_df.agg(F.count("*"), F.min("below")).first()
    if n_files:
        message = "a stream cannot read %d empty or hidden files in %s, such as %s"
        logger.warning(message, n_files, folder, example_path)
    return _to_sensor_files(
        _load_files(file_stream_reader(spark, max_batch_bytes), folder)
    )


def _load_files(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    files_df = (
        reader.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .load(folder, recursiveFileLookup=True)
    )
    return files_df.select(
        F.col("_metadata.file_path").alias("uri"), "modificationTime", "content"
    )


def _to_sensor_files(files_df: DataFrame) -> DataFrame:
    path = _percent_decode(F.col("uri"))
    is_encoded = base_name(path).startswith(_ENCODED_NAME_PREFIX)
    return files_df.select(
        F.when(is_encoded, _percent_decode(path)).otherwise(path).alias("file_path"),
        F.lit(None).cast("long").alias("recorder_id"),
        F.col("modificationTime").cast("timestamp_ntz").alias("arrived_at"),
        F.col("content").cast("string"),
    )


def write_sensor_folder(
    lines_df: DataFrame, folder: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Write valid parsed lines to a new folder of sensor files and return the rejected lines.

    Consecutive flights of an aircraft share a file until it reaches `target_bytes`, so each
    partition should be sorted by aircraft, path and line number. Spark's built-in writers cannot
    put the aircraft ID in the file name, so tasks write the files directly. File names and contents
    are deterministic, which makes retries idempotent: a retried task only writes missing files.
    """
    destination = Folder(lines_df.sparkSession, folder)
    if destination.exists():
        raise StoreError(f"{folder} already exists")
    destination.create()
    lines_df = lines_df.select("file_path", "line_no", "line", "reason", "aircraftid")
    writer = _make_partition_writer(to_arrow_uri(destination.uri()), target_bytes)
    rejected_df = materialize(lines_df.mapInArrow(writer, lines_df.schema))
    destination.publish_text("_SUCCESS", "")
    return rejected_df.drop("aircraftid")


def _make_partition_writer(uri: str, target_bytes: int):
    # Nested definitions are pickled by value, so executors do not need this package installed.
    class BufferedFileWriter:
        def __init__(self):
            self.filesystem, self.root = FileSystem.from_uri(uri)
            self.aircraft = self.last_path = None
            self.text = bytearray()

        def add(self, aircraft_id: str, path: str, body: bytes) -> None:
            is_full = len(self.text) >= target_bytes and path != self.last_path
            if is_full or aircraft_id != self.aircraft:
                self.flush()
            self.aircraft, self.last_path = aircraft_id, path
            self.text += body + b"\n"

        def flush(self) -> None:
            if not self.text:
                return
            name = f"{hashlib.sha256(self.last_path.encode()).hexdigest()[:24]}-{self.aircraft}.csv"
            if ":" in name or "\0" in name:
                name = _ENCODED_NAME_PREFIX + quote(name)
            temp_path = f"{self.root}/.draft-{uuid.uuid4().hex}"
            final_path = f"{self.root}/{name}"
            if not self.filesystem.get_file_info(final_path).is_file:
                with self.filesystem.open_output_stream(temp_path) as stream:
                    stream.write(HEADER + self.text)
                self.filesystem.move(temp_path, final_path)
            self.text = bytearray()

    def group_lines_by_file(batch: pa.RecordBatch):
        """Return (aircraft ID, path, text) for each run of consecutive lines from one file."""
        runs = pc.run_end_encode(batch["file_path"])
        offsets = pa.array([0, *runs.run_ends.to_pylist()], pa.int32())
        grouped_lines = pa.ListArray.from_arrays(offsets, batch["line"].cast("binary"))
        bodies = pc.binary_join(grouped_lines, b"\n")
        aircraft_ids = batch["aircraftid"].take(offsets[:-1])
        return zip(
            aircraft_ids.to_pylist(), runs.values.to_pylist(), bodies.to_pylist()
        )

    def write_partition(batches):
        writer = BufferedFileWriter()
        for batch in batches:
            for flight in group_lines_by_file(batch.filter(batch["reason"].is_null())):
                writer.add(*flight)
            yield batch.filter(batch["reason"].is_valid())
        writer.flush()

    return write_partition
