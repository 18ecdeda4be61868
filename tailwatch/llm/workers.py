"""Configure a Spark session to run this package's code on its Python workers."""

import io
import uuid
from functools import cache
from pathlib import Path
from zipfile import ZipFile

from pyspark.sql import SparkSession

import tailwatch
from tailwatch.sources.filesystem import Folder
from tailwatch.sources.scratch import scratch_path

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@cache
def prepare_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size and ship this package to the executors, once per session.

    Several copies of each text batch are held off-heap, so batches are capped at 6 MB unless the
    session already sets a limit. A package imported from an archive has already been distributed.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "6m")
    package_dir = Path(tailwatch.__file__).parent
    zip_buffer = io.BytesIO()
    if package_dir.is_dir():
        with ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.write(module_path, module_path.relative_to(package_dir.parent))
        staging_dir = Folder(spark, scratch_path(spark, "code"))
        zip_name = f"{uuid.uuid4().hex}.zip"
        staging_dir.publish_bytes(zip_name, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(staging_dir.path(zip_name))
