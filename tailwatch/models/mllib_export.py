"""Export a tree in MLlib's native format, for applications that score with MLlib."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import SparkSession

from tailwatch.errors import StoreError
from tailwatch.models.tree import Node, Tree
from tailwatch.sources.filesystem import Folder


def _gini(node: Node) -> float:
    return 2 * node.probability * (1 - node.probability)


def _total_weight(node: Node) -> float:
    return node.weight_0 + node.weight_1


def save_mllib_tree(spark: SparkSession, tree: Tree, path: str) -> None:
    """Write a new `PipelineModel` that assembles the features by name and applies the tree."""
    if Folder(spark, path).exists():
        raise StoreError(f"{path} already exists")
    # PySpark has no API for building a tree from its nodes, so use the JVM classes.
    jvm_spark = spark._jvm.org.apache.spark

    def to_java_node(node: Node):
        weights = spark.sparkContext._gateway.new_array(spark._jvm.double, 2)
        weights[0], weights[1] = node.weight_0, node.weight_1
        impurity_stats = jvm_spark.mllib.tree.impurity.GiniCalculator(
            weights, round(_total_weight(node))
        )
        if node.is_leaf:
            return jvm_spark.ml.tree.LeafNode(
                node.prediction, _gini(node), impurity_stats
            )
        children = tree.by_number[node.left_no], tree.by_number[node.right_no]
        gain = _gini(node) - sum(
            _gini(c) * _total_weight(c) for c in children
        ) / _total_weight(node)
        split = jvm_spark.ml.tree.ContinuousSplit(node.feature_no, node.threshold)
        return jvm_spark.ml.tree.InternalNode(
            node.prediction,
            _gini(node),
            gain,
            *map(to_java_node, children),
            split,
            impurity_stats,
        )

    root = to_java_node(tree.by_number[0])
    java_model = jvm_spark.ml.classification.DecisionTreeClassificationModel(
        root, len(tree.features), 2
    )
    model = DecisionTreeClassificationModel(java_model)
    model.set(model.maxDepth, tree.settings.max_depth)
    model.set(model.minInstancesPerNode, tree.settings.min_instances)
    assembler = VectorAssembler(inputCols=list(tree.features), outputCol="features")
    PipelineModel([assembler, model]).save(path)
