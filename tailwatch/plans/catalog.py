"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tailwatch.plans import (
    audits,
    evaluation,
    features,
    labeling,
    maintenance,
    scoring,
    sensors,
    streams,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    sensors,
    labeling,
    audits,
    features,
    training,
    evaluation,
    scoring,
    maintenance,
    streams,
)


def named_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name in module order."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
