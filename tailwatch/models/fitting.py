"""Fit MLlib decision trees in four passes over the data, regardless of row count.

Rows with the same label and the same bin for every feature are indistinguishable to a tree. They
are therefore pre-aggregated into histogram cells, and MLlib trains on those. Four features give at
most 2 * 32**4 cells, so MLlib's pass for each level of each tree costs the same for a million rows
as for a trillion.
"""

import math
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailwatch.frames import cached, constants, evaluate_once, create_local_df
from tailwatch.models.binning import (
    MAX_BINS,
    SplitThresholds,
    compute_subset_thresholds,
    bucketize,
)
from tailwatch.models.matrix import COMPAT_WEIGHT
from tailwatch.models.tree import Node, Tree
from tailwatch.settings import FEATURE_COLUMNS, TreeSettings

# Declaring the number of classes in the metadata avoids an extra MLlib job to count them.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}
_INSTANCES_PER_TASK = 50_000


def read_mllib_nodes(model: DecisionTreeClassificationModel) -> list[Node]:
    """Return the nodes of a fitted MLlib tree, numbered in preorder."""
    nodes = []

    def visit(java_node) -> int:
        node_no = len(nodes)
        weight_0, weight_1 = [*java_node.impurityStats().stats(), 0.0][:2]
        nodes.append(Node(node_no, None, None, None, None, weight_0, weight_1))
        if java_node.numDescendants():
            split = java_node.split()
            nodes[node_no] = nodes[node_no]._replace(
                feature_no=split.featureIndex(),
                threshold=split.threshold(),
                left_no=visit(java_node.leftChild()),
                right_no=visit(java_node.rightChild()),
            )
        return node_no

    # PySpark does not expose tree nodes, so read them from the JVM object.
    visit(model._java_obj.rootNode())
    return nodes


@dataclass(frozen=True)
class Cells:
    """Histogram of training rows, with one cell per combination of label and feature bins."""

    counts: DataFrame
    cuts: SplitThresholds
    class_sizes: tuple[int, int]
    n_cells: int

    def without(self, feature: str) -> "Cells":
        """Return a copy that excludes `feature` from training."""
        return replace(
            self, cuts={name: t for name, t in self.cuts.items() if name != feature}
        )

    def feature_vector(self) -> Column:
        """Assemble the already binned feature columns into an MLlib vector."""
        return array_to_vector(F.array(*self.cuts).cast("array<double>")).alias(
            "features"
        )

    def instances(self, min_instances: int, balanced: bool = True) -> DataFrame:
        """Build weighted MLlib instances that produce the same tree as the original rows.

        MLlib's `minInstancesPerNode` ignores weights. Each cell is therefore exploded into one
        instance per row, capped at that limit, and its total weight is distributed across them.
        """
        n_rows = F.col("n_rows")
        n_copies = F.least(n_rows, F.lit(min_instances))
        rows_per_copy = F.when(F.col("copy_no") == 1, n_rows - n_copies + 1).otherwise(
            1
        )
        row_weight_0, row_weight_1 = map(float, self._units(balanced))
        weight = rows_per_copy * F.when(F.col("label") == 1, row_weight_1).otherwise(
            row_weight_0
        )
        n_tasks = 1 + self._max_instances(min_instances) // _INSTANCES_PER_TASK
        return (
            evaluate_once(self.counts.coalesce(n_tasks), features=self.feature_vector())
            .withColumn("copy_no", F.explode(F.sequence(F.lit(1), n_copies)))
            .select("features", "label", weight.alias("weight"))
            .withMetadata("label", _BINARY_LABEL_METADATA)
        )

    def tree_parameters(self, settings: TreeSettings) -> dict:
        """Return the parameters for an MLlib tree estimator trained on `instances`."""
        # MLlib finds split candidates in a sample of maxBins**2 instances. Raise maxBins so the
        # sample covers every instance; the candidates are still limited by the existing bins.
        max_bins = max(
            MAX_BINS, math.isqrt(self._max_instances(settings.min_instances)) + 1
        )
        return {
            "maxDepth": settings.max_depth,
            "minInstancesPerNode": settings.min_instances,
            "maxBins": max_bins,
            "weightCol": "weight",
            "seed": 0,
        }

    def fit_tree(
        self, settings: TreeSettings = TreeSettings(), balanced: bool = True
    ) -> Tree:
        """Fit a tree using weighted Gini impurity. Empty input gives one leaf that predicts 0."""
        if all(self.class_sizes):
            classifier = DecisionTreeClassifier(**self.tree_parameters(settings))
            model = classifier.fit(self.instances(settings.min_instances, balanced))
            nodes = [self._restore(node, balanced) for node in read_mllib_nodes(model)]
        elif any(self.class_sizes):
            nodes = [
                Node(
                    0, None, None, None, None, *self._weigh(self.class_sizes, balanced)
                )
            ]
        else:
            nodes = [Node(0, None, None, None, None, 1.0, 0.0)]
        return Tree(tuple(nodes), tuple(self.cuts), settings)

    def _max_instances(self, min_instances: int) -> int:
        return min(sum(self.class_sizes), self.n_cells * min_instances)

    def _units(self, balanced: bool) -> tuple[int, int]:
        """Return MLlib row weights per label, as integers so that sums are order-independent."""
        return self.class_sizes[::-1] if balanced else (1, 1)

    def _weigh(self, row_counts: Sequence[int], balanced: bool) -> list[float]:
        if not balanced:
            return [count * COMPAT_WEIGHT for count in row_counts]
        total = sum(self.class_sizes)
        return [
            count * total / (2 * size) if size else 0.0
            for count, size in zip(row_counts, self.class_sizes)
        ]

    def _restore(self, node: Node, balanced: bool) -> Node:
        """Convert a node's bin index and MLlib weights to a feature value and class weights."""
        row_weight_0, row_weight_1 = self._units(balanced)
        row_counts = round(node.weight_0 / row_weight_0), round(
            node.weight_1 / row_weight_1
        )
        weight_0, weight_1 = self._weigh(row_counts, balanced)
        if not node.is_leaf:
            thresholds = list(self.cuts.values())[node.feature_no]
            node = node._replace(threshold=thresholds[int(node.threshold)])
        return node._replace(weight_0=weight_0, weight_1=weight_1)


def _count_binned_rows(
    rows: DataFrame, subsets: Sequence[Column], thresholds: list[SplitThresholds]
) -> DataFrame:
    """Bucketize once on the union of all thresholds, then remap to per-subset bins and count."""
    merged = {
        name: sorted({t for subset in thresholds for t in subset[name]})
        for name in thresholds[0]
    }

    def subset_bin(name: str) -> Column:
        lower_bounds = [-math.inf, *merged[name]]
        lookup = constants(
            (
                bisect_right(subset[name], low)
                for subset in thresholds
                for low in lower_bounds
            ),
            "int",
        )
        return F.get(lookup, F.col("subset") * len(lower_bounds) + F.col(name)).alias(
            name
        )

    flagged_df = rows.select(*merged, "label", F.array(*subsets).alias("member"))
    return (
        bucketize(flagged_df, merged)
        .select(*merged, "label", F.posexplode("member").alias("subset", "is_member"))
        .where("is_member")
        .groupBy("subset", *map(subset_bin, merged), "label")
        .agg(F.count("*").alias("n_rows"))
    )


@contextmanager
def cells_of_subsets(
    rows: DataFrame,
    subsets: Sequence[Column],
    features: Sequence[str] = tuple(FEATURE_COLUMNS),
) -> Iterator[list[Cells]]:
    """Yield `Cells` for the usable rows matching each filter, cached for reuse across fits.

    All subsets share the same scans, but each has its own thresholds and class sizes.
    """
    thresholds = compute_subset_thresholds(rows, features, subsets)
    class_size_aggs = [
        F.sum(F.when(F.col("label") == c, F.col("n_rows")).otherwise(0)) for c in (0, 1)
    ]
    with cached(_count_binned_rows(rows, subsets, thresholds)) as counts_df:
        stats_rows = (
            counts_df.groupBy("subset").agg(*class_size_aggs, F.count("*")).collect()
        )
        stats_by_subset = {
            i: ((n_0, n_1), n_cells) for i, n_0, n_1, n_cells in stats_rows
        }
        yield [
            Cells(
                counts_df.where(F.col("subset") == i),
                subset_thresholds,
                *stats_by_subset.get(i, ((0, 0), 0)),
            )
            for i, subset_thresholds in enumerate(thresholds)
        ]


@contextmanager
def cells_of(
    rows: DataFrame, features: Sequence[str] = tuple(FEATURE_COLUMNS)
) -> Iterator[Cells]:
    """Aggregate usable labelled rows into `Cells`, cached for reuse across fits."""
    with cells_of_subsets(rows, [F.lit(True)], features) as [cells]:
        yield cells


def fit_tree(
    rows: DataFrame,
    settings: TreeSettings = TreeSettings(),
    features: Sequence[str] = tuple(FEATURE_COLUMNS),
    balanced: bool = True,
) -> Tree:
    """Fit one tree to usable labelled rows, with class weights computed from those rows."""
    with cells_of(rows, features) as cells:
        return cells.fit_tree(settings, balanced)


def fit_tree_nodes(
    rows: DataFrame, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Fit a class-weighted tree and return its nodes with their training row counts."""
    with cells_of(rows) as cells:
        tree = cells.fit_tree(settings)
    total = sum(cells.class_sizes)
    node_records = []
    for node, depth, _, _ in tree.walk() if total else ():
        n_negative, n_positive = (
            round(2 * weight * size / total)
            for weight, size in zip((node.weight_0, node.weight_1), cells.class_sizes)
        )
        split = node.feature_no, node.threshold, node.left_no, node.right_no
        row_counts = n_negative + n_positive, n_positive
        node_records.append(
            (
                node.node_no,
                depth,
                *split,
                *row_counts,
                node.probability,
                node.prediction,
            )
        )
    return create_local_df(
        rows.sparkSession,
        node_records,
        "node_no int, depth int, feature_no int, threshold double, left_no int, right_no int,"
        " n_rows long, n_positive long, probability double, prediction double",
    )
