"""Finite-value checks and mergeable aggregates for an order-independent mean."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Partial aggregates of a group of readings, which can be merged with others later.
TOTALS_COLUMNS = ["n_readings", "sum_coarse", "sum_fine"]

# Adding and then subtracting this constant rounds to the nearest multiple of 2**-16.
_COARSE_ROUNDING_OFFSET = 1.5 * 2**36


def is_finite(value: Column | str) -> Column:
    """Check that a value is not null, NaN or infinite. The result is never null."""
    return F.coalesce(F.abs(value) < float("inf"), F.lit(False))


def all_finite(column_names: Iterable[str]) -> Column:
    """Check that every named column is finite."""
    return reduce(and_, map(is_finite, column_names))


def reading_totals_aggs(value: Column) -> list[Column]:
    """Return aggregates that reduce readings to `TOTALS_COLUMNS`.

    Floating-point sums depend on summation order, and a difference in the last bits can push a
    mean across a tree's split threshold. Each value is therefore split into a coarse and a fine
    part, both of which sum exactly at sensor magnitudes. Batch jobs, incremental refreshes and
    streams then produce the same mean regardless of how the readings are partitioned.
    """
    coarse = (value + _COARSE_ROUNDING_OFFSET) - _COARSE_ROUNDING_OFFSET
    return [
        F.count(value).alias("n_readings"),
        F.sum(coarse).alias("sum_coarse"),
        F.sum(value - coarse).alias("sum_fine"),
    ]


def merge_totals_aggs() -> list[Column]:
    """Return aggregates that merge partial totals by summing `TOTALS_COLUMNS`."""
    return [F.sum(name).alias(name) for name in TOTALS_COLUMNS]


def mean_from_totals(prefix: str = "") -> Column:
    """Compute the mean reading from `TOTALS_COLUMNS`, or null if there are no readings."""
    count, coarse, fine = (F.col(prefix + name) for name in TOTALS_COLUMNS)
    return F.try_divide(coarse + fine, count)
