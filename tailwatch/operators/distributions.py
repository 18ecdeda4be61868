"""Per-feature distribution statistics: quantiles, alarm thresholds, PR AUC and drift.

Inputs are expected to be usable labelled rows. Feature cardinality can be as high as the row
count, so none of these functions sorts an entire feature in a single task.
"""

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tailwatch.frames import shuffle_partitions, create_local_df, union_all
from tailwatch.functions import metrics
from tailwatch.functions.days import month_start
from tailwatch.models.binning import MAX_BINS, approximate_thresholds, bucketize
from tailwatch.models.evaluation import pr_auc, pr_segment_precision
from tailwatch.settings import FEATURE_COLUMNS

_CLASS_COUNT_COLUMNS = ("n_positive", "n_negative")
_MIN_RANGES = 128
# With bins that each hold 1/p of the positives, the PR AUC error is at most about
# (1.5 + 0.4 ln p) / p, which is 0.004 here.
_SCORE_BINS = 1024


def _unpivot_features(
    df: DataFrame, id_columns: list[str], value_column: str
) -> DataFrame:
    return df.unpivot(id_columns, FEATURE_COLUMNS, "feature", value_column)


def _cumulative_class_counts(df: DataFrame, range_filter: Column) -> DataFrame:
    """Return class counts per `feature` and `value`, with `running_` and `total_` variants.

    Counts are first aggregated by value range, which needs very little shuffle. Only ranges that
    match `range_filter` are then aggregated by individual value. The approximate range boundaries
    only partition the work; all counts are exact.
    """
    n_ranges = max(_MIN_RANGES, 4 * shuffle_partitions(df))
    feature_structs = [
        F.struct(
            F.lit(name).alias("feature"),
            F.col(f"{name}_range").alias("range_no"),
            F.col(name).alias("value"),
        )
        for name in FEATURE_COLUMNS
    ]
    bucketed = bucketize(
        df, approximate_thresholds(df, FEATURE_COLUMNS, n_ranges), suffix="_range"
    ).select("label", F.inline(F.array(*feature_structs)))
    feature_window = Window.partitionBy("feature")
    ranges = (
        bucketed.groupBy("feature", "range_no")
        .agg(*metrics.class_count_aggs())
        .withColumns(
            {f"total_{n}": F.sum(n).over(feature_window) for n in _CLASS_COUNT_COLUMNS}
        )
        .withColumns(
            {
                f"running_{n}": F.sum(n).over(feature_window.orderBy("range_no"))
                for n in _CLASS_COUNT_COLUMNS
            }
        )
        .withColumn("opened", range_filter)
        .where("opened")
        .select(
            "feature",
            "range_no",
            *[f"total_{n}" for n in _CLASS_COUNT_COLUMNS],
            *[
                (F.col(f"running_{n}") - F.col(n)).alias(f"below_{n}")
                for n in _CLASS_COUNT_COLUMNS
            ],
        )
    )
    range_window = Window.partitionBy("feature", "range_no").orderBy("value")
    # Safe to broadcast: `ranges` has at most `n_ranges` rows per feature.
    return (
        bucketed.join(F.broadcast(ranges), ["feature", "range_no"])
        .groupBy(*ranges.columns, "value")
        .agg(*metrics.class_count_aggs())
        .withColumns(
            {
                f"running_{n}": F.col(f"below_{n}") + F.sum(n).over(range_window)
                for n in _CLASS_COUNT_COLUMNS
            }
        )
    )


def find_alarm_thresholds(df: DataFrame) -> DataFrame:
    """Find the threshold per feature that maximizes balanced accuracy when alarming above it."""
    positives = F.col("total_n_positive")
    negatives = F.col("total_n_negative")
    fn = F.col("running_n_positive")
    tn = F.col("running_n_negative")
    tp, fp = positives - fn, negatives - tn

    def scaled_accuracy(true_positives: Column) -> Column:
        # Balanced accuracy scaled to a common denominator, so ties compare exactly.
        return (
            true_positives.cast("decimal(16)") * negatives
            + tn.cast("decimal(16)") * positives
        )

    # Prune by upper bound: at best, a threshold inside a range classifies all its rows correctly.
    best_boundary_score = F.max(scaled_accuracy(tp)).over(Window.partitionBy("feature"))
    may_contain_best = scaled_accuracy(tp + F.col("n_positive")) >= best_boundary_score
    candidate = F.struct(
        F.col("value").alias("threshold"),
        *[
            count.alias(name)
            for count, name in zip((tp, fp, fn, tn), metrics.CONFUSION_COLUMNS)
        ],
    )
    return (
        _cumulative_class_counts(
            df, (positives > 0) & (negatives > 0) & may_contain_best
        )
        .groupBy("feature")
        .agg(
            F.max_by(candidate, F.struct(scaled_accuracy(tp), -F.col("value"))).alias(
                "best"
            )
        )
        .select("feature", "best.*")
        .select("*", metrics.balanced_accuracy())
    )


def approximate_bins(df: DataFrame, n_bins: int = MAX_BINS) -> DataFrame:
    """Estimate each feature's equal-frequency bin boundaries, with a rank error of up to 0.04%."""
    probabilities = [k / n_bins for k in range(1, n_bins)]
    quantiles = df.agg(
        F.count("*").alias("n_rows"),
        *[
            F.percentile_approx(name, probabilities, 2500).alias(name)
            for name in FEATURE_COLUMNS
        ],
    )
    return (
        _unpivot_features(quantiles, ["n_rows"], "boundaries")
        .select("*", F.posexplode("boundaries").alias("position", "boundary"))
        .select(
            "feature", (F.col("position") + 1).alias("cut_no"), "n_rows", "boundary"
        )
    )


def approximate_pr_areas(df: DataFrame) -> DataFrame:
    """Estimate the PR AUC of each feature when used on its own as the score.

    Scores are binned by quantiles of the positive rows. Each quantile value gets its own bin, so
    a frequent value produces the same point as on the exact curve.
    """
    quantiles = approximate_thresholds(
        df.where(F.col("label") == 1), FEATURE_COLUMNS, _SCORE_BINS
    )
    thresholds = {
        name: sorted(
            {edge for v in values for edge in (math.nextafter(v, -math.inf), v)}
        )
        for name, values in quantiles.items()
    }
    bin_counts = (
        _unpivot_features(bucketize(df, thresholds), ["label"], "pool")
        .groupBy("feature", "pool")
        .agg(*metrics.class_count_aggs())
    )
    zero_counts = create_local_df(
        df.sparkSession,
        [(name, 0, 0) for name in FEATURE_COLUMNS],
        "feature string, n_positive long, n_negative long",
    )
    return (
        union_all([bin_counts, zero_counts])
        .withColumn("height", pr_segment_precision(["feature"], "pool"))
        .groupBy("feature")
        .agg(
            F.sum(F.col("n_positive") + F.col("n_negative")).alias("n_rows"),
            F.sum("n_positive").alias("n_positive"),
            pr_auc("height").alias("area_under_pr"),
        )
    )


def _exact_bins(df: DataFrame, n_bins: int) -> dict[str, tuple[list[float], list[int]]]:
    """Return each feature's distinct exact quantiles and the row counts of the resulting bins."""
    upper_rank = F.col("running_n_positive") + F.col("running_n_negative")
    total = F.col("total_n_positive") + F.col("total_n_negative")
    lower_rank = upper_rank - F.col("n_positive") - F.col("n_negative")
    # A group contains rank ceil(k * total / n_bins) if the fraction is in (lower_rank, upper_rank].
    contains_quantile = F.exists(
        F.sequence(F.lit(1), F.lit(n_bins - 1)),
        lambda k: (lower_rank * n_bins < k * total)
        & (k * total <= upper_rank * n_bins),
    )
    quantiles = _cumulative_class_counts(df, contains_quantile).where(contains_quantile)
    quantiles_by_feature = defaultdict(list)
    for feature, *entry in sorted(
        quantiles.select("feature", "value", upper_rank, total).collect()
    ):
        quantiles_by_feature[feature].append(entry)
    bins = {}
    for feature, entries in quantiles_by_feature.items():
        thresholds, ranks, totals = zip(*entries)
        sizes = [high - low for low, high in zip((0, *ranks), (*ranks, totals[0]))]
        bins[feature] = (list(thresholds), sizes)
    return bins


def compute_drift(
    baseline: DataFrame, samples: DataFrame, n_bins: int = 10
) -> DataFrame:
    """Compute the population stability index (PSI) per feature and month against the baseline.

    Bins are baseline quantiles (deciles by default). Each bin count is smoothed by adding 0.5, so
    the PSI stays finite when a bin is empty.
    """
    bins = _exact_bins(baseline, n_bins)
    thresholds = {name: bins[name][0] if bins else [] for name in FEATURE_COLUMNS}
    expected = create_local_df(
        samples.sparkSession,
        [(name, sizes) for name, (_, sizes) in bins.items()],
        "feature string, sizes array<long>",
    )
    observed = (
        _unpivot_features(bucketize(samples, thresholds), ["timeid"], "bin")
        .groupBy("feature", month_start("timeid"))
        .agg(
            F.array(*[F.count_if(F.col("bin") == b) for b in range(n_bins)]).alias(
                "counts"
            )
        )
    )
    histogram_window = Window.partitionBy("feature", "month_start")
    p, q = (
        (count + 0.5) / F.sum(count + 0.5).over(histogram_window)
        for count in (F.col("n_observed"), F.col("n_expected"))
    )
    # Safe to broadcast: `expected` has one row per feature.
    return (
        observed.join(F.broadcast(expected), "feature")
        .select("*", F.posexplode("sizes").alias("bin", "n_expected"))
        .withColumn("n_observed", F.get("counts", "bin"))
        .withColumn("term", (p - q) * F.log(p / q))
        .groupBy("feature", "month_start")
        .agg(
            F.sum("n_observed").alias("n_samples"),
            F.count("*").cast("int").alias("n_bins"),
            F.sum("term").alias("psi"),
        )
    )
