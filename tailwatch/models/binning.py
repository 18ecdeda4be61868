"""Compute candidate split thresholds for decision trees and bin features by them."""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tailwatch.frames import constants, shuffle_partitions, create_local_df

MAX_BINS = 32

_ENTRY_SCHEMA = "struct<no int, range int, x double>"
_RANGE_KEY_COLUMNS = ["subset", "no", "range"]
# Limits the counts collected to the driver. The number of ranges does not affect the thresholds.
_MAX_RANGES = 4096

SplitThresholds = dict[str, list[float]]


class _ValueRange(NamedTuple):
    """An inclusive range of feature values and its row count. Both bounds are observed values."""

    low: float
    high: float
    n_rows: int


def _midpoint(low: float, high: float) -> float:
    middle = low / 2 + high / 2
    return middle if low <= middle < high else low


def approximate_thresholds(
    df: DataFrame, features: Sequence[str], n_bins: int
) -> SplitThresholds:
    """Return up to `n_bins - 1` distinct, evenly spaced approximate quantiles of each feature."""
    percentiles = constants((k / n_bins for k in range(1, n_bins)), "double")
    quantiles = df.agg(
        *[F.percentile_approx(name, percentiles, 8 * n_bins) for name in features]
    ).first()
    return {
        name: sorted(set(values or [])) for name, values in zip(features, quantiles)
    }


def compute_candidate_thresholds(
    df: DataFrame, features: Sequence[str]
) -> SplitThresholds:
    """Return up to `MAX_BINS - 1` thresholds per feature, giving roughly equal-frequency bins."""
    return compute_subset_thresholds(df, features, [F.lit(True)])[0]


def compute_subset_thresholds(
    df: DataFrame, features: Sequence[str], subset_filters: Sequence[Column]
) -> list[SplitThresholds]:
    """Compute candidate thresholds for the rows matching each filter, in three passes overall.

    Thresholds come from exact ranks, so the tree does not depend on partitioning or on a feature's
    scale and offset. Rows are first counted per approximate quantile range, and only the values in
    the few ranges that contain a bin edge are shuffled and sorted.
    """
    range_bounds = approximate_thresholds(
        df, features, min(4 * shuffle_partitions(df), _MAX_RANGES)
    )
    entries = [
        F.struct(F.lit(feature_idx), F.col(f"{name}_range"), F.col(name)).cast(
            _ENTRY_SCHEMA
        )
        for feature_idx, name in enumerate(features)
    ]
    values_df = (
        bucketize(df, range_bounds, suffix="_range")
        .select(
            F.array(*entries).alias("entries"), F.posexplode(F.array(*subset_filters))
        )
        .where("col")
        .select(F.col("pos").alias("subset"), F.inline("entries"))
    )
    ranges = defaultdict(dict)
    range_stats_df = values_df.groupBy(_RANGE_KEY_COLUMNS).agg(
        F.min("x"), F.max("x"), F.count("*")
    )
    for subset_idx, feature_idx, range_idx, *stats in sorted(range_stats_df.collect()):
        ranges[subset_idx, feature_idx][range_idx] = _ValueRange(*stats)

    thresholds = [{name: [] for name in features} for _ in subset_filters]
    for (subset_idx, feature_idx), feature_ranges in _collect_value_ranges(
        values_df, ranges
    ).items():
        thresholds[subset_idx][features[feature_idx]] = _thresholds_from_ranges(
            sorted(feature_ranges)
        )
    return thresholds


def _collect_value_ranges(
    values_df: DataFrame, ranges: Mapping[tuple[int, int], Mapping[int, _ValueRange]]
) -> dict[tuple[int, int], list[_ValueRange]]:
    """Return the value ranges per subset and feature, splitting any that may span several bins."""
    refined_ranges = defaultdict(list)
    ranges_to_split = []
    for key, feature_ranges in ranges.items():
        rank_offset = 0
        total = sum(value_range.n_rows for value_range in feature_ranges.values())
        maybe_low_cardinality = (
            sum(
                1 + (value_range.low < value_range.high)
                for value_range in feature_ranges.values()
            )
            <= MAX_BINS
        )
        for range_idx, value_range in feature_ranges.items():
            spans_bins = _rank_to_bin(rank_offset + 0.5, total) < _rank_to_bin(
                rank_offset + value_range.n_rows - 0.5, total
            )
            if value_range.low < value_range.high and (
                spans_bins or maybe_low_cardinality
            ):
                ranges_to_split.append(
                    (*key, range_idx, rank_offset, total, maybe_low_cardinality)
                )
            else:
                refined_ranges[key].append(value_range)
            rank_offset += value_range.n_rows
    for subset_idx, feature_idx, *value_range in (
        _split_ranges_at_bin_edges(values_df, ranges_to_split).collect()
        if ranges_to_split
        else ()
    ):
        refined_ranges[subset_idx, feature_idx].append(_ValueRange(*value_range))
    return refined_ranges


def _split_ranges_at_bin_edges(
    values_df: DataFrame, ranges_to_split: list[tuple]
) -> DataFrame:
    """Sort the given ranges (at most `MAX_BINS` per subset and feature) and split at bin edges."""
    schema = "subset int, no int, range int, before long, total long, maybe_few boolean"
    ranges_df = create_local_df(values_df.sparkSession, ranges_to_split, schema)
    cumulative_window = (
        Window.partitionBy(_RANGE_KEY_COLUMNS)
        .orderBy("x")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    midrank = (
        F.col("before") + F.sum("count").over(cumulative_window) - F.col("count") / 2
    )
    value_rank = F.least(F.row_number().over(cumulative_window), F.lit(MAX_BINS + 1))
    subrange_keys = {
        "bin": F.floor(midrank * MAX_BINS / F.col("total")),
        "value_no": F.when(F.col("maybe_few"), value_rank),
    }
    return (
        values_df.join(F.broadcast(ranges_df), _RANGE_KEY_COLUMNS)
        .groupBy(*ranges_df.columns, "x")
        .count()
        .withColumns(subrange_keys)
        .groupBy(*_RANGE_KEY_COLUMNS, *subrange_keys)
        .agg(F.min("x"), F.max("x"), F.sum("count"))
        .drop("range", *subrange_keys)
    )


def _rank_to_bin(rank: float, total: int) -> int:
    return math.floor(rank * MAX_BINS / total)


def _thresholds_from_ranges(ranges: list[_ValueRange]) -> list[float]:
    """Return the thresholds between adjacent bins.

    Values are binned by midrank, unless there are few enough to give each value its own bin.
    """
    if len(ranges) <= MAX_BINS and all(
        value_range.low == value_range.high for value_range in ranges
    ):
        bins = range(len(ranges))
    else:
        end_ranks = list(accumulate(value_range.n_rows for value_range in ranges))
        bins = [
            _rank_to_bin(end_rank - value_range.n_rows / 2, end_ranks[-1])
            for value_range, end_rank in zip(ranges, end_ranks)
        ]
    return [
        _midpoint(left.high, right.low)
        for (left, left_bin), (right, right_bin) in pairwise(zip(ranges, bins))
        if left_bin < right_bin
    ]


def bucketize(
    df: DataFrame, thresholds: Mapping[str, Sequence[float]], suffix: str = ""
) -> DataFrame:
    """Replace each feature with its bin index: the number of its sorted `thresholds` it exceeds.

    If `suffix` is given, the bin indices are added as new columns instead.
    """
    input_cols = [name for name in thresholds if thresholds[name]]
    bin_exprs = {name + suffix: F.lit(0) for name in thresholds}
    if not input_cols:
        return df.withColumns(bin_exprs)
    # Bucketizer puts a value equal to a split in the upper bin, so raise each threshold by one ULP.
    splits = [
        sorted(
            {
                -math.inf,
                *(
                    math.nextafter(threshold, math.inf)
                    for threshold in thresholds[name]
                ),
                math.inf,
            }
        )
        for name in input_cols
    ]
    bucket_cols = [f"{name}_bucket" for name in input_cols]
    bin_exprs |= {
        name + suffix: F.col(bucket_col).cast("int")
        for name, bucket_col in zip(input_cols, bucket_cols)
    }
    bucketizer = Bucketizer(
        inputCols=input_cols, outputCols=bucket_cols, splitsArray=splits
    )
    return bucketizer.transform(df).withColumns(bin_exprs).drop(*bucket_cols)
