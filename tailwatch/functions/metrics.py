"""Binary classification metrics, computed from the columns `tp`, `fp`, `fn` and `tn`.

Label 1 is the positive class. A metric is null if its denominator is zero.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

CONFUSION_COLUMNS = ["tp", "fp", "fn", "tn"]


def class_count_aggs() -> list[Column]:
    """Return aggregates that count labelled rows as `n_positive` and `n_negative`."""
    return [
        F.count_if(F.col("label") == 1).alias("n_positive"),
        F.count_if(F.col("label") == 0).alias("n_negative"),
    ]


def confusion_count_aggs() -> list[Column]:
    """Return aggregates that compute the confusion matrix from class counts and `prediction`."""
    predicted_positive = F.col("prediction") == 1
    cells = {
        "tp": (predicted_positive, "n_positive"),
        "fp": (predicted_positive, "n_negative"),
        "fn": (~predicted_positive, "n_positive"),
        "tn": (~predicted_positive, "n_negative"),
    }
    return [
        F.sum(F.when(condition, F.col(count_col)).otherwise(0)).alias(name)
        for name, (condition, count_col) in cells.items()
    ]


def _safe_proportion(count_col: str, complement_col: str) -> Column:
    return F.try_divide(count_col, F.col(count_col) + F.col(complement_col))


def accuracy() -> Column:
    """Return the fraction of rows predicted correctly."""
    tp, fp, fn, tn = map(F.col, CONFUSION_COLUMNS)
    return F.try_divide(tp + tn, tp + fp + fn + tn).alias("accuracy")


def recall() -> Column:
    """Return the fraction of positive rows that are predicted positive."""
    return _safe_proportion("tp", "fn").alias("recall")


def precision() -> Column:
    """Return the fraction of positive predictions that are correct."""
    return _safe_proportion("tp", "fp").alias("precision")


def false_alarm_rate() -> Column:
    """Return the false positive rate: the fraction of negative rows predicted positive."""
    return _safe_proportion("fp", "tn").alias("false_alarm_rate")


def balanced_accuracy() -> Column:
    """Return the mean of the per-class recalls."""
    return ((_safe_proportion("tp", "fn") + _safe_proportion("tn", "fp")) / 2).alias(
        "balanced_accuracy"
    )


def weighted_f1() -> Column:
    """Return the mean of the per-class F1 scores, weighted by class support."""
    tp, fp, fn, tn = map(F.col, CONFUSION_COLUMNS)

    def f1(n_correct: Column) -> Column:
        return F.coalesce(
            F.try_divide(2 * n_correct, 2 * n_correct + fp + fn), F.lit(0.0)
        )

    weighted_sum = f1(tp) * (tp + fn) + f1(tn) * (tn + fp)
    return F.try_divide(weighted_sum, tp + fp + fn + tn).alias("weighted_f1")
