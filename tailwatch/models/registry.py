"""Model registry: one table row per tree, holding its nodes, settings and feature order."""

from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tailwatch.errors import StoreError
from tailwatch.frames import create_local_df
from tailwatch.models.tree import Node, Tree
from tailwatch.settings import FEATURE_COLUMNS, HORIZON_DAYS, TreeSettings
from tailwatch.sources.schemas import OPTIONAL_COLUMNS, SCHEMAS
from tailwatch.sources.store import Commit, Snapshot, Store, Table

MODELS = Table("tree_models")

_SCHEMA = StructType([*SCHEMAS["tree_models"], *OPTIONAL_COLUMNS["tree_models"]])
# Trees are embedded in the query plan, so cap the number of nodes per pass over the data.
_NODES_PER_PASS = 1000


@dataclass(frozen=True)
class Model:
    """A tree with its model ID, save timestamp and label horizon in days."""

    model_id: int
    tree: Tree
    saved_at: datetime = field(default_factory=datetime.now)
    horizon_days: int = HORIZON_DAYS


def model_of_row(row: Row) -> Model:
    """Deserialize a model table row into a `Model`."""
    record = row.asDict()
    tree = Tree(
        nodes=tuple(Node(**node.asDict()) for node in row.nodes),
        features=tuple(record.get("features") or FEATURE_COLUMNS),
        settings=TreeSettings(row.max_depth, row.min_instances),
    )
    return Model(
        row.model_id, tree, row.saved_at, record.get("horizon_days") or HORIZON_DAYS
    )


def get_current_model(models_df: DataFrame) -> Model:
    """Return the most recently saved model, breaking ties by highest ID."""
    row = models_df.orderBy(F.desc("saved_at"), F.desc("model_id")).first()
    if row is None:
        raise StoreError("the model table is empty; train a model first")
    return model_of_row(row)


def tree_batches(
    models_df: DataFrame, max_nodes: int = _NODES_PER_PASS
) -> Iterator[dict[int, Tree]]:
    """Yield all trees keyed by model ID, in batches small enough to score in a single pass."""
    batch, n_nodes = {}, 0
    for model in map(model_of_row, models_df.toLocalIterator()):
        if batch and n_nodes + len(model.tree.nodes) > max_nodes:
            yield batch
            batch, n_nodes = {}, 0
        batch[model.model_id] = model.tree
        n_nodes += len(model.tree.nodes)
    if not batch:
        raise StoreError("the model table is empty; train a model first")
    yield batch


def save_model(commit: Commit, model: Model) -> None:
    """Overwrite the stored model. The previous one stays active until the commit is published."""
    tree = model.tree
    row = (
        model.model_id,
        model.saved_at,
        tree.settings.max_depth,
        tree.settings.min_instances,
        [node._asdict() for node in tree.nodes],
        list(tree.features),
        model.horizon_days,
    )
    commit.replace(MODELS, create_local_df(commit.spark, [row], _SCHEMA))


def load_model(store: Store | Snapshot) -> Model:
    """Load the current model from a store or snapshot."""
    return get_current_model(store.read(MODELS))
