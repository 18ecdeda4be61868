"""Score trees with native column expressions, avoiding joins, shuffles and Python UDFs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailwatch.frames import constants
from tailwatch.models.tree import Node, Tree

# Above these limits, a single nested conditional is too large for Spark's SQL parser and codegen.
_MAX_NESTED_DEPTH = 12
_MAX_NESTED_NODES = 255


def _node_positions(tree: Tree) -> dict[int, int]:
    return {node.node_no: position for position, node in enumerate(tree.nodes)}


def _nested_case_expr(tree: Tree) -> Column:
    positions = _node_positions(tree)

    def to_sql(node: Node) -> str:
        if node.is_leaf:
            return str(positions[node.node_no])
        feature = tree.features[node.feature_no].replace("`", "``")
        left, right = (
            to_sql(tree.by_number[child]) for child in (node.left_no, node.right_no)
        )
        return f"IF(`{feature}` <= {node.threshold!r}D, {left}, {right})"

    return F.expr(to_sql(tree.by_number[0]))


def _iterative_traversal_expr(tree: Tree) -> Column:
    positions = _node_positions(tree)
    # Leaves point to themselves, so rows that reach one before the last iteration stay there.
    transitions = [
        (
            (0, 0.0, pos, pos)
            if node.is_leaf
            else (
                node.feature_no,
                node.threshold,
                positions[node.left_no],
                positions[node.right_no],
            )
        )
        for pos, node in enumerate(tree.nodes)
    ]
    feature, threshold, left, right = map(
        constants, zip(*transitions), ("int", "double", "int", "int")
    )
    values = F.array(*tree.features)
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(tree.depth)),
        F.lit(positions[0]),
        lambda pos, _: F.when(
            values[feature[pos]] <= threshold[pos], left[pos]
        ).otherwise(right[pos]),
    )


def leaf_position(tree: Tree) -> Column:
    """Return the index in `tree.nodes` of the leaf that each row reaches."""
    can_nest = tree.depth <= _MAX_NESTED_DEPTH and len(tree.nodes) <= _MAX_NESTED_NODES
    return _nested_case_expr(tree) if can_nest else _iterative_traversal_expr(tree)


def predict(tree: Tree) -> Column:
    """Return the predicted label for each row."""
    return constants((node.prediction for node in tree.nodes), "double")[
        leaf_position(tree)
    ]


def score(df: DataFrame, tree: Tree, only_if: Column | None = None) -> DataFrame:
    """Add `leaf_no`, `raw_score` (the leaf's positive weight), `probability` and `prediction`.

    Feature columns are resolved by name. Rows that do not satisfy `only_if` get nulls.
    """
    position = (
        leaf_position(tree) if only_if is None else F.when(only_if, leaf_position(tree))
    )
    leaf_lookups = {
        "leaf_no": constants((node.node_no for node in tree.nodes), "int"),
        "raw_score": constants((node.weight_1 for node in tree.nodes), "double"),
        "probability": constants((node.probability for node in tree.nodes), "double"),
        "prediction": constants((node.prediction for node in tree.nodes), "double"),
    }
    return (
        df.withColumn("leaf_position", position)
        .withColumns(
            {
                name: F.get(values, "leaf_position")
                for name, values in leaf_lookups.items()
            }
        )
        .drop("leaf_position")
    )
