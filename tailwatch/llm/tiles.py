"""Tiled similarity self-join that preserves connectivity without materializing all pairs.

Each task compares one tile (at most two blocks of a group) at a time and emits only one row per
member, so groups can be of any size. Groups larger than one block take two passes:

1. Compare members within each block, adding the group's pivot to every block. Members connected to
   the pivot are already in one component. In a group of near duplicates, that is almost all of them.
2. Compare only the unmatched members, against each other and against the pivot's component.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailwatch.frames import shuffle_partitions
from tailwatch.llm import arrays
from tailwatch.llm.components import find_component_roots
from tailwatch.llm.corpus import checkpoint_to_storage

_BLOCK_ROWS = 1024
_BLOCK_BYTES = 4 << 20

_PASSTHROUGH_COLUMNS = ["group", "node", "n_bytes", "group_size", "n_blocks"]


class Similarity(NamedTuple):
    """Callbacks that define a pairwise similarity test.

    `prepare` converts payloads to a NumPy array. `compare` takes two prepared arrays and returns a
    boolean match matrix.
    """

    prepare: Callable[[pa.Array], np.ndarray]
    compare: Callable[[np.ndarray, np.ndarray], np.ndarray]


def link_similar_pairs(
    members: DataFrame, payloads: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return edges (`node`, `root`, `group_size`) that connect similar members of each group.

    The edges form the same connected components as the full set of similar pairs would.

    `members` has columns `group`, `node`, `n_bytes` (payload size) and `priority` (for pivot
    selection). `payloads` has `node` and `payload`. A member that matches no other gets a self-loop.
    """
    groups = checkpoint_to_storage(
        members.groupBy("group")
        .agg(
            F.count("*").alias("group_size"),
            _required_block_count().alias("n_blocks"),
            F.max_by("node", "priority").alias("pivot"),
            F.bit_xor(F.xxhash64("node")).alias("line_up"),
        )
        .where(F.col("group_size") > 1)
        # Deduplicate groups with identical members, since they would produce the same edges.
        .dropDuplicates(["line_up", "group_size", "pivot"])
    )
    is_pivot = F.col("node") == F.col("pivot")
    block_ids = F.when(is_pivot, _index_sequence(F.col("n_blocks"))).otherwise(
        F.array(_hash_to_block("n_blocks"))
    )
    assignments = members.join(groups, "group").select(
        *_PASSTHROUGH_COLUMNS,
        F.explode(block_ids).alias("tile"),
        is_pivot.alias("leads"),
        F.lit(True).alias("one_block"),
    )
    edges = _join_and_compare_tiles(assignments, payloads, similarity)

    multi_block_edges = edges.where(F.col("n_blocks") > 1)
    if not multi_block_edges.where(~F.col("reaches_lead")).isEmpty():
        edges = edges.unionByName(
            _join_and_compare_tiles(
                _assign_unmatched_to_tiles(multi_block_edges), payloads, similarity
            )
        )
    return edges.select("node", "root", "group_size")


def _required_block_count() -> Column:
    return F.ceil(
        F.greatest(F.count("*") / _BLOCK_ROWS, F.sum("n_bytes") / _BLOCK_BYTES)
    )


def _hash_to_block(n_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), n_blocks_col)


def _index_sequence(n: Column) -> Column:
    return F.sequence(F.lit(0), n - 1)


def _assign_unmatched_to_tiles(multi_block_edges: DataFrame) -> DataFrame:
    """Assign members to tiles for the second pass.

    Blocks of unmatched members are numbered first, and each is paired with itself and every later
    block.
    """
    is_unmatched = ~F.col("reaches_lead")
    unmatched_block_counts = (
        multi_block_edges.where(is_unmatched)
        .groupBy("group")
        .agg(_required_block_count().alias("n_stray_blocks"))
    )
    n_unmatched_blocks = F.col("n_stray_blocks")
    own_block = F.col("own")
    other_block = F.col("other")
    n_total_blocks = n_unmatched_blocks + F.col("n_blocks")
    assigned_block = F.when(is_unmatched, _hash_to_block("n_stray_blocks")).otherwise(
        n_unmatched_blocks + _hash_to_block("n_blocks")
    )
    paired_blocks = _index_sequence(
        F.when(is_unmatched, n_total_blocks).otherwise(n_unmatched_blocks)
    )
    return (
        multi_block_edges.dropDuplicates(["group", "node"])
        .join(checkpoint_to_storage(unmatched_block_counts), "group")
        .select(
            "*", assigned_block.alias("own"), F.explode(paired_blocks).alias("other")
        )
        .select(
            *_PASSTHROUGH_COLUMNS,
            (
                F.least(own_block, other_block) * n_total_blocks
                + F.greatest(own_block, other_block)
            ).alias("tile"),
            (own_block < other_block).alias("leads"),
            (own_block == other_block).alias("one_block"),
        )
    )


def _join_and_compare_tiles(
    assignments: DataFrame, payloads: DataFrame, similarity: Similarity
) -> DataFrame:
    schema = ", ".join(f"{name} long" for name in [*_PASSTHROUGH_COLUMNS, "root"])
    return checkpoint_to_storage(
        assignments.join(payloads, "node")
        .repartition(shuffle_partitions(assignments), "group", "tile")
        .sortWithinPartitions("group", "tile", F.desc("leads"))
        .mapInArrow(
            partial(_compare_tiles, similarity), f"{schema}, reaches_lead boolean"
        )
    )


def _find_tile_runs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return arrays.find_runs(batch["group"].to_numpy(), batch["tile"].to_numpy())


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted rows into batches of about `_BLOCK_BYTES` without splitting a tile."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        starts, sizes = _find_tile_runs(combined)
        tile_offsets = arrays.lengths_to_offsets(combined["n_bytes"].to_numpy())[
            starts
        ].repeat(sizes)
        chunks = [
            combined.slice(*run)
            for run in zip(*arrays.find_runs(tile_offsets // _BLOCK_BYTES))
        ]
        yield from chunks[:-1]
        pending = chunks[-1:]
    yield from pending


def _compare_tiles(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_tile(batches):
        features = similarity.prepare(batch["payload"])
        is_left = np.asarray(batch["leads"])
        is_single_block = np.asarray(batch["one_block"])
        starts, sizes = _find_tile_runs(batch)
        tile_roots = []
        for start, size in zip(starts, sizes):
            tile = features[start : start + size]
            if is_single_block[start]:
                pairs = _find_pairs_within_block(tile, similarity)
            else:
                pairs = _find_pairs_across_blocks(
                    tile, is_left[start : start + size].sum(), similarity
                )
            tile_roots.append(find_component_roots(size, *pairs))
        roots = np.concatenate(tile_roots)
        yield pa.record_batch(
            {name: batch[name].cast(pa.int64()) for name in _PASSTHROUGH_COLUMNS}
            | {
                "root": batch["node"].take(roots + starts.repeat(sizes)),
                "reaches_lead": roots == 0,
            }
        )


def _find_pairs_within_block(
    tile: np.ndarray, similarity: Similarity
) -> tuple[np.ndarray, ...]:
    """Return indices of similar pairs, skipping pairs where both already match the first member."""
    is_similar = np.eye(len(tile), dtype=bool)
    if len(tile) > 1:
        is_similar[0, 1:] = similarity.compare(tile[:1], tile[1:])
    if len(tile) > 2 and not is_similar[0].all():
        is_similar[~is_similar[0], 1:] = similarity.compare(
            tile[~is_similar[0]], tile[1:]
        )
    return is_similar.nonzero()


def _find_pairs_across_blocks(
    tile: np.ndarray, n_left: int, similarity: Similarity
) -> tuple[np.ndarray, ...]:
    is_similar = np.zeros((n_left, len(tile)), bool)
    if 0 < n_left < len(tile):
        is_similar[:, n_left:] = similarity.compare(tile[:n_left], tile[n_left:])
    return is_similar.nonzero()
