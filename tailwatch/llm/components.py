"""Distributed connected components for graphs that may not fit on a single machine."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailwatch.llm.corpus import checkpoint_to_storage

_BATCHES_PER_CONTRACTION = 100


def find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, for an in-memory graph."""
    root = np.arange(n_nodes)
    while (roots_differ := root[src] != root[dst]).any():
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root[root] != root).any():
            root = root[root]
    return root


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (`node`, `root`), return each node with its component's smallest node as `root`.

    The roots themselves have no row. In each iteration, every task contracts its local edges into
    stars, and pointer jumping then moves each edge to its root's root. Edges are partitioned by
    their larger endpoint, so the centre of a huge star causes no skew. Each iteration is
    checkpointed.
    """
    endpoints = F.greatest("node", "root").alias("node"), F.least("node", "root").alias(
        "root"
    )
    edges = edges.where(F.col("node") != F.col("root")).select(*endpoints)
    while True:
        contracted = edges.hint("rebalance", "node").mapInArrow(
            _contract_edges, "node long, root long"
        )
        stars = checkpoint_to_storage(contracted)
        parents = checkpoint_to_storage(
            stars.groupBy(F.col("node").alias("child")).agg(
                F.min("root").alias("parent"),
                (F.min("root") < F.max("root")).alias("torn"),
            )
        )
        with_parents = stars.join(parents, F.col("root") == F.col("child"), "left")
        if (
            parents.where("torn").isEmpty()
            and with_parents.where(F.col("parent").isNotNull()).isEmpty()
        ):
            return parents.select("child", "parent").toDF("node", "root")
        edges = with_parents.select("node", F.coalesce("parent", "root").alias("root"))


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while buffered := list(islice(batches, _BATCHES_PER_CONTRACTION)):
        endpoints = np.stack(
            [column.to_numpy() for column in pa.Table.from_batches(buffered).columns]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        roots = nodes[find_component_roots(len(nodes), *node_indices.reshape(2, -1))]
        yield pa.record_batch(
            {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
        )
