"""Spark helpers shared by the operators: column handling, row keys and staging tables."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tailwatch.errors import SchemaError
from tailwatch.llm.arrays import CHUNK_BYTES, iter_text_chunks
from tailwatch.llm.workers import prepare_workers
from tailwatch.sources.scratch import materialize, scratch_path

DOC_KEY_COLUMNS = ["key_id", "key_text"]

_MAX_DOC_ID = 2**63 - 1
_MAX_BROADCAST_ROWS = 500_000
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Corpus:
    """A documents table whose passthrough columns are aliased to avoid name collisions."""

    def __init__(self, docs: DataFrame, *extra_required_cols: str):
        prepare_workers(docs.sparkSession)
        missing_cols = {"doc_id", "text", *extra_required_cols}
        self._original_names = {}
        for position, name in enumerate(docs.columns):
            internal_name = (
                name.lower() if name.lower() in missing_cols else f"carried_{position}"
            )
            missing_cols.discard(internal_name)
            self._original_names[internal_name] = name
        if missing_cols:
            raise SchemaError(f"the documents lack the columns {sorted(missing_cols)}")
        self.rows = docs.toDF(*self._original_names).withColumns(
            {
                "doc_id": F.col("doc_id").cast("long"),
                "text": F.col("text").cast("string"),
            }
        )

    @cached_property
    def ids_are_unique(self) -> bool:
        """Whether every `doc_id` is non-null and unique."""
        return self.rows.agg(F.count("*") == F.count_distinct("doc_id")).first()[0]

    def keyed(self) -> DataFrame:
        """Return the rows with `DOC_KEY_COLUMNS`, a composite key that identifies and orders them.

        Null ids sort last, and different texts with the same id are ordered by their hash. Rows
        with the same id and text are one document. If the ids are unique the hash is set to zero,
        so that it adds almost nothing to shuffle size.
        """
        text_hash = F.xxhash64("text", F.isnull("doc_id"))
        return self.rows.withColumns(
            {
                "key_id": F.coalesce("doc_id", F.lit(_MAX_DOC_ID)),
                "key_text": F.lit(0).cast("long") if self.ids_are_unique else text_hash,
            }
        )

    def result(self, rows: DataFrame, *added_cols: str) -> DataFrame:
        """Select the input columns under their original names, followed by `added_cols`."""
        input_cols = [
            F.col(internal_name).alias(name)
            for internal_name, name in self._original_names.items()
            if name.lower() not in added_cols
        ]
        return rows.select(*input_cols, *added_cols)


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return F.coalesce("text", F.lit(""))


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, however often `body` references it inside higher-order functions."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def checkpoint_to_storage(rows: DataFrame) -> DataFrame:
    """Write `rows` to the shared checkpoint directory and clean up the upstream shuffle files."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_KEY)
    conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a large intermediate result in its own temporary directory, deleted on exit."""
    spark = rows.sparkSession
    temp_path = scratch_path(spark, "temporary")
    rows.write.parquet(temp_path)
    try:
        yield spark.read.schema(rows.schema).parquet(temp_path)
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(temp_path)
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        hadoop_path.getFileSystem(hadoop_conf).delete(hadoop_path, True)


def broadcast_if_small(narrow_df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint if the DataFrame has few rows. A larger one is left to a shuffle join."""
    return F.broadcast(narrow_df) if n_rows <= _MAX_BROADCAST_ROWS else narrow_df


def with_arrow_text_columns(
    rows: DataFrame,
    compute: Callable[..., dict],
    schema: str,
    *extra_input_cols: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in `schema` by applying `compute` to Arrow arrays of texts.

    `compute` receives whole texts, about `chunk_bytes` at a time, with nulls replaced by empty
    strings, plus one array for each of `extra_input_cols`. No other column leaves the JVM.
    """
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    @F.arrow_udf(result_type)
    def compute_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_text_chunks(
            map(pa.RecordBatch.from_struct_array, batches), chunk_bytes
        ):
            yield pa.record_batch(
                compute(*chunk.columns), schema=arrow_schema
            ).to_struct_array()
        # Release memory, as this worker may sit idle while another stage needs the executor's memory.
        pa.default_memory_pool().release_unused()

    inputs = F.struct(
        F.make_valid_utf8(text_or_empty()).alias("text"), *extra_input_cols
    )
    # The generator stops Spark from evaluating the UDF twice when a later filter uses a result column.
    return rows.select("*", F.inline(F.array(compute_in_chunks(inputs))))
