"""List and read the files that Spark's file listing skips.

Spark skips empty files and paths whose file or folder name starts with a dot or an underscore.
Listing and reading run on the executors; nothing is collected to the driver. Executor-side
functions are nested so they are pickled by value and executors do not need this package installed.
"""

import logging
import re
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tailwatch.frames import shuffle_partitions, create_local_df
from tailwatch.sources.filesystem import Folder
from tailwatch.sources.scratch import materialize

logger = logging.getLogger(__name__)

# Number of subfolder levels distributed across tasks. Below that, each task lists recursively.
_DISTRIBUTED_LISTING_LEVELS = 2
_HIDDEN_PATH_PATTERN = re.compile(
    r"/\.|/_[^/=]*\Z|/_(?!metadata|common_metadata)[^/=]*/"
)
# Success markers, checksum files and temporary files from incomplete writes.
_BOOKKEEPING_FILE_PATTERN = re.compile(
    r"/(_SUCCESS|\.draft-[0-9a-f]{32}|\.[^/]+\.crc|[^/]*\._COPYING_)\Z"
)


def to_arrow_uri(hadoop_uri: str) -> str:
    """Convert a Hadoop URI to its PyArrow equivalent."""
    return hadoop_uri.replace("s3a://", "s3://", 1)


def list_skipped_files(spark: SparkSession, folder: str) -> DataFrame:
    """List skipped files with their `root` URI, relative path (`below`) and `modified` time.

    Logs a warning and returns no rows if PyArrow cannot open the file system.
    """
    roots = [to_arrow_uri(uri) for uri in Folder(spark, folder).matching_folders()]
    try:
        for root in roots[:1]:
            FileSystem.from_uri(root)
    except (OSError, pa.ArrowException) as error:
        logger.warning(
            "hidden and empty files in %s cannot be looked for: %s", folder, error
        )
        roots = []
    schema = "root string, below string, is_folder boolean, modified timestamp"
    entries_df = create_local_df(
        spark, [(root, "", True, None) for root in roots], schema
    )
    for level in range(_DISTRIBUTED_LISTING_LEVELS + 1):
        lister = _make_folder_lister(
            to_arrow_schema(entries_df.schema),
            recursive=level == _DISTRIBUTED_LISTING_LEVELS,
        )
        partitioned_df = (
            entries_df.repartition(shuffle_partitions(entries_df), "below")
            if level
            else entries_df
        )
        entries_df = materialize(partitioned_df.mapInArrow(lister, entries_df.schema))
        if entries_df.where("is_folder").isEmpty():
            break
    return entries_df.drop("is_folder")


def read_skipped_files(listing_df: DataFrame) -> DataFrame:
    """Read the listed files and return their `uri`, `modificationTime` and `content`."""

    @F.arrow_udf("binary")
    def read_content(roots: pa.Array, paths: pa.Array) -> pa.Array:
        resolved_roots = {
            root: FileSystem.from_uri(root) for root in roots.unique().to_pylist()
        }
        contents = []
        for root, relative_path in zip(roots.to_pylist(), paths.to_pylist()):
            filesystem, base_path = resolved_roots[root]
            with filesystem.open_input_file(base_path + relative_path) as file:
                contents.append(file.read())
        return pa.array(contents, pa.binary())

    escaped_path = F.replace(F.col("below"), F.lit("%"), F.lit(quote("%")))
    return listing_df.repartition(shuffle_partitions(listing_df), "below").select(
        F.concat("root", escaped_path).alias("uri"),
        F.col("modified").alias("modificationTime"),
        read_content("root", "below").alias("content"),
    )


def _make_folder_lister(schema: pa.Schema, recursive: bool):
    def list_children(root: str, relative_path: str):
        filesystem, base_path = FileSystem.from_uri(root)
        for info in filesystem.get_file_info(
            FileSelector(base_path + relative_path, recursive=recursive)
        ):
            path = info.path.removeprefix(base_path)
            is_folder = info.type == FileType.Directory
            is_skipped = info.is_file and (
                info.size == 0 or _HIDDEN_PATH_PATTERN.search(path)
            )
            if (is_folder and not recursive) or (
                is_skipped and not _BOOKKEEPING_FILE_PATTERN.search(path)
            ):
                yield dict(zip(schema.names, (root, path, is_folder, info.mtime)))

    def expand_folders(batches):
        for batch in batches:
            entries = []
            for entry in batch.to_pylist():
                root, relative_path, is_folder, _ = entry.values()
                entries += list_children(root, relative_path) if is_folder else [entry]
            yield pa.RecordBatch.from_pylist(entries, schema)

    return expand_folders
