"""Import a decision tree saved in MLlib's native format."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.tuning import CrossValidatorModel
from pyspark.sql import SparkSession

from tailwatch.errors import SchemaError
from tailwatch.models.fitting import read_mllib_nodes
from tailwatch.models.tree import Tree
from tailwatch.settings import FEATURE_COLUMNS, TreeSettings

_SUPPORTED_MODEL_TYPES = (
    CrossValidatorModel,
    PipelineModel,
    DecisionTreeClassificationModel,
)


def load_mllib_tree(
    spark: SparkSession, path: str, features: Sequence[str] = tuple(FEATURE_COLUMNS)
) -> Tree:
    """Load a saved tree, an assembler-and-tree pipeline, or a cross-validator's best model.

    The feature order comes from the pipeline's assembler if present, otherwise from `features`.
    """
    class_name = spark.read.json(f"{path}/metadata").first()["class"].rpartition(".")[2]
    model = next(
        (
            cls.load(path)
            for cls in _SUPPORTED_MODEL_TYPES
            if cls.__name__ == class_name
        ),
        None,
    )
    if isinstance(model, CrossValidatorModel):
        model = model.bestModel
    match model.stages if isinstance(model, PipelineModel) else [model]:
        case [
            VectorAssembler() as assembler,
            DecisionTreeClassificationModel() as tree,
        ]:
            features = assembler.getInputCols()
        case [DecisionTreeClassificationModel() as tree]:
            pass
        case _:
            raise SchemaError(f"{path} holds no decision tree on unscaled features")
    features = tuple(name.lower() for name in features)
    if (
        tree.numClasses > 2
        or tree.numFeatures != len(features)
        or set(features) - set(FEATURE_COLUMNS)
    ):
        raise SchemaError(
            f"{path} is not a two-class tree on {', '.join(FEATURE_COLUMNS)}"
        )
    settings = TreeSettings(tree.getMaxDepth(), tree.getMinInstancesPerNode())
    return Tree(tuple(read_mllib_nodes(tree)), features, settings)
