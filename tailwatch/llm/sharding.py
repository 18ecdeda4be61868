"""Reshard a Parquet corpus to new capacities with minimal data movement.

Planning requires only shard sizes. Text is never shuffled: the task that reads a block of rows
writes it directly to the target shard, and files with no moved rows are not rewritten.
"""

import json
import uuid
from collections import Counter
from collections.abc import Callable, Hashable, Mapping, Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tailwatch.errors import StoreError
from tailwatch.frames import create_local_df
from tailwatch.llm.corpus import broadcast_if_small, checkpoint_to_storage
from tailwatch.llm.min_cost_flow import (
    Transfer,
    plan_min_cost_transfers,
    allocate_proportionally,
)
from tailwatch.skew import add_running_totals
from tailwatch.sources.filesystem import Folder, escape_glob

_MANIFEST_FILE = "_shards.json"
_ROW_OVERHEAD_BYTES = 16
_ROWS_PER_SUBTOTAL = 1024


class ShardFile(NamedTuple):
    """A Parquet file containing a contiguous range of a shard's slots (row positions)."""

    shard: int
    first_slot: int
    n_rows: int
    uri: str


class Block(NamedTuple):
    """An inclusive range of slots in a source shard, and the target shard it is assigned to."""

    old_shard: int
    first_slot: int
    last_slot: int
    new_shard: int
    n_bytes: int


class ShardedTable(NamedTuple):
    """A table split into numbered shards. Each shard's rows occupy contiguous slots from 0."""

    spark: SparkSession
    schema: StructType
    files: list[ShardFile]

    @classmethod
    def from_parquet(cls, spark: SparkSession, path: str) -> "ShardedTable":
        """Load a plain Parquet table with one shard per non-empty file, ordered by path."""
        scan = spark.read.parquet(escape_glob(path))
        row_counts = sorted(
            scan.groupBy(scan.metadataColumn("_metadata").file_path).count().collect()
        )
        files = [
            ShardFile(shard, 0, n_rows, uri)
            for shard, (uri, n_rows) in enumerate(row_counts)
        ]
        return cls(spark, scan.schema, files)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "ShardedTable":
        """Load a table from the manifest that `reshard` published in `folder`."""
        manifest = json.loads(Folder(spark, folder).read_text(_MANIFEST_FILE))
        files = [ShardFile(*file) for file in manifest["files"]]
        return cls(spark, StructType.fromJson(manifest["schema"]), files)

    def rows(self) -> DataFrame:
        """Return a DataFrame with `shard`, `slot` and a `row` struct of the original columns."""
        if not self.files:
            schema = StructType.fromDDL("shard int, slot long").add("row", self.schema)
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        scan = reader.parquet(*[escape_glob(unquote(file.uri)) for file in self.files])
        metadata = scan.metadataColumn("_metadata")
        files_df = create_local_df(
            self.spark, self.files, "shard int, first long, n long, uri string"
        )
        return (
            scan.select(
                F.struct("*").alias("row"), metadata.file_path, metadata.row_index
            )
            .toDF("row", "uri", "row_index")
            .join(broadcast_if_small(files_df, len(self.files)), "uri")
            .select("shard", (F.col("first") + F.col("row_index")).alias("slot"), "row")
        )


def text_size(row: Column) -> Column:
    """Return the UTF-8 byte length of a row's text (0 if null) plus 16 bytes of overhead."""
    return F.zeroifnull(F.octet_length(row["text"])).cast("long") + _ROW_OVERHEAD_BYTES


def reshard(
    table: ShardedTable,
    capacities: Sequence[float],
    output: str,
    size: Callable[[Column], Column] = text_size,
    zones: Mapping[int, Hashable] | None = None,
) -> tuple[ShardedTable, list[Block]]:
    """Rebalance shards in proportion to `capacities`. Return the new table and the moved blocks.

    `size` must return positive values. Rows are never split, so a shard can deviate from its target
    size by at most one row's size per assigned block, and very large rows can leave a shard empty.
    Rows are identified by position, so null or duplicate IDs and any other columns pass through
    unchanged. An empty table produces empty shards.

    No files are deleted, and the new table still references the unchanged source files. The
    manifest is written to `output` last, so a failed run can be safely retried.
    """
    spark = table.spark
    folder = Folder(table.spark, output)
    if folder.exists(_MANIFEST_FILE):
        raise StoreError(f"{output} already holds a sharded table")
    row_sizes = checkpoint_to_storage(
        table.rows().select("shard", "slot", size(F.col("row")).alias("size"))
    )
    shard_stats = row_sizes.groupBy("shard").agg(F.sum("size"), F.count("*")).collect()
    if sum(n_rows for *_, n_rows in shard_stats) != sum(
        file.n_rows for file in table.files
    ):
        raise StoreError("the table's files no longer hold the rows that were listed")
    current_sizes = {shard: n_bytes for shard, n_bytes, _ in shard_stats}
    target_sizes = allocate_proportionally(sum(current_sizes.values()), capacities)
    blocks = _align_transfers_to_rows(
        row_sizes, plan_min_cost_transfers(current_sizes, target_sizes, zones)
    )

    retained_counts = Counter(
        {source: last + 1 for source, _, last, target, _ in blocks if source == target}
    )
    files = [
        f for f in table.files if f.first_slot + f.n_rows <= retained_counts[f.shard]
    ]
    if affected_files := sorted(set(table.files) - set(files)):
        next_slot = Counter({f.shard: f.first_slot + f.n_rows for f in sorted(files)})
        attempt_path = folder.path(f"files-{uuid.uuid4().hex}")
        for shard, uri, n_rows in _rewrite_shards(
            table._replace(files=affected_files), blocks, attempt_path
        ):
            files.append(ShardFile(shard, next_slot[shard], n_rows, uri))
            next_slot[shard] += n_rows

    files.sort()
    manifest = json.dumps({"schema": table.schema.jsonValue(), "files": files})
    if not folder.publish_text(_MANIFEST_FILE, manifest):
        raise StoreError(f"another job has published a sharded table in {output}")
    return table._replace(files=files), [
        b for b in blocks if b.old_shard != b.new_shard
    ]


def _align_transfers_to_rows(
    row_sizes: DataFrame, transfers: list[Transfer]
) -> list[Block]:
    """Convert byte transfers into blocks of whole rows.

    Each shard's transfers map to consecutive byte ranges, with retained bytes first. A row is
    assigned to the range that contains its midpoint.
    """
    offsets, byte_ranges = Counter(), []
    for source, target, n_bytes in sorted(
        transfers, key=lambda t: t.old_shard != t.new_shard
    ):
        byte_ranges.append((source, target, offsets[source], offsets[source] + n_bytes))
        offsets[source] += n_bytes
    plan = create_local_df(
        row_sizes.sparkSession,
        byte_ranges,
        "shard int, target int, low long, high long",
    )
    bucketed = row_sizes.withColumn(
        "subtotal", F.expr(f"slot div {_ROWS_PER_SUBTOTAL}")
    )
    midpoint = F.expr("running_size - size + size div 2")
    blocks_df = (
        add_running_totals(bucketed, ["shard"], "slot", "subtotal", sums=["size"])
        .join(broadcast_if_small(plan, len(byte_ranges)), "shard")
        .where((midpoint >= F.col("low")) & (midpoint < F.col("high")))
        .groupBy("shard", "target")
        .agg(F.min("slot"), F.max("slot"), F.sum("size"))
    )
    return sorted(
        Block(source, first, last, target, n)
        for source, target, first, last, n in blocks_df.collect()
    )


def _rewrite_shards(
    table: ShardedTable, blocks: list[Block], path: str
) -> list[tuple[int, str, int]]:
    """Write rows partitioned by target shard. Return each new file's shard, URI and row count."""
    spark, partition_column = table.spark, "shard"
    while partition_column in map(str.lower, table.schema.names):
        partition_column += "_"
    plan = create_local_df(
        spark, blocks, "shard int, low long, high long, target int, n_bytes long"
    )
    (
        table.rows()
        .join(broadcast_if_small(plan, len(blocks)), "shard")
        .where(F.col("slot").between(F.col("low"), F.col("high")))
        .sortWithinPartitions("target", "shard", "slot")
        .select("row.*", F.col("target").alias(partition_column))
        .write.partitionBy(partition_column)
        .parquet(path)
    )
    scan = spark.read.parquet(escape_glob(path))
    grouped_by_file = scan.groupBy(
        partition_column, scan.metadataColumn("_metadata").file_path
    )
    return sorted(grouped_by_file.count().collect())
