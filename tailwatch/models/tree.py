"""Plain Python representation of a fitted decision tree, matching its storage format."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

from tailwatch.settings import FEATURE_COLUMNS, TreeSettings

Bounds = tuple[float | None, ...]


class Node(NamedTuple):
    """A tree node. Rows with feature <= `threshold` go left; a leaf's split fields are None.

    The weights are the class-weighted counts, per label, of training rows that reached the node.
    """

    node_no: int
    feature_no: int | None
    threshold: float | None
    left_no: int | None
    right_no: int | None
    weight_0: float
    weight_1: float

    @property
    def is_leaf(self) -> bool:
        """Whether the node has no children."""
        return self.left_no is None

    @property
    def probability(self) -> float:
        """The weighted fraction of positive rows."""
        return self.weight_1 / (self.weight_0 + self.weight_1)

    @property
    def prediction(self) -> float:
        """The weighted majority class, or 0 on a tie."""
        return float(self.weight_1 > self.weight_0)

    def as_leaf(self) -> "Node":
        """Return a copy of this node with its split removed."""
        return self._replace(
            feature_no=None, threshold=None, left_no=None, right_no=None
        )


class NodeRegion(NamedTuple):
    """A node, its depth, and the per-feature bounds `(lower, upper]` of the rows that reach it."""

    node: Node
    depth: int
    lower: Bounds
    upper: Bounds


def _tighten_bounds(bounds: Bounds, node: Node, combine) -> Bounds:
    index = node.feature_no
    bound = (
        node.threshold
        if bounds[index] is None
        else combine(bounds[index], node.threshold)
    )
    return (*bounds[:index], bound, *bounds[index + 1 :])


@dataclass(frozen=True)
class Tree:
    """A binary tree rooted at node 0. Each node's `feature_no` is an index into `features`."""

    nodes: tuple[Node, ...]
    features: tuple[str, ...] = tuple(FEATURE_COLUMNS)
    settings: TreeSettings = TreeSettings()

    @cached_property
    def by_number(self) -> dict[int, Node]:
        """The nodes keyed by `node_no`."""
        return {node.node_no: node for node in self.nodes}

    @cached_property
    def depth(self) -> int:
        """The maximum number of splits between the root and a leaf."""
        return max(region.depth for region in self.walk())

    def walk(self) -> Iterator[NodeRegion]:
        """Yield the region of every node in preorder."""
        unbounded = (None,) * len(self.features)
        stack = [NodeRegion(self.by_number[0], 0, unbounded, unbounded)]
        while stack:
            node, depth, lower, upper = region = stack.pop()
            yield region
            if not node.is_leaf:
                left = self.by_number[node.left_no]
                right = self.by_number[node.right_no]
                stack.append(
                    NodeRegion(
                        right, depth + 1, _tighten_bounds(lower, node, max), upper
                    )
                )
                stack.append(
                    NodeRegion(
                        left, depth + 1, lower, _tighten_bounds(upper, node, min)
                    )
                )

    def rules(self) -> dict[int, str]:
        """Return the decision rule for each leaf, such as `60.5 < sensor_avg <= 63.0`."""

        def format_condition(
            feature: str, low: float | None, high: float | None
        ) -> str:
            if high is None:
                return f"{feature} > {low}"
            return (
                f"{feature} <= {high}"
                if low is None
                else f"{low} < {feature} <= {high}"
            )

        def format_rule(region: NodeRegion) -> str:
            ranges = zip(self.features, region.lower, region.upper)
            conditions = [
                format_condition(*entry)
                for entry in ranges
                if entry[1:] != (None, None)
            ]
            return " and ".join(conditions) or "true"

        return {
            region.node.node_no: format_rule(region)
            for region in self.walk()
            if region.node.is_leaf
        }

    def cut_back(self, max_depth: int) -> "Tree":
        """Return the tree pruned to `max_depth`.

        Splits are chosen greedily from the root down, so this equals refitting with that limit.
        """
        nodes = tuple(
            region.node.as_leaf() if region.depth == max_depth else region.node
            for region in self.walk()
            if region.depth <= max_depth
        )
        return Tree(nodes, self.features, replace(self.settings, max_depth=max_depth))
