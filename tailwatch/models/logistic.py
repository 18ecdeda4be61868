"""Class-weighted logistic regression using damped Newton's method, with one aggregation per step.

A single outlier flattens the loss along its feature, so solvers that test convergence on the loss
or scale by the standard deviation stop far from the minimum. This solver scales each feature by its
5th-95th percentile range and converges only when the gradient in that scale is near zero.
"""

from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailwatch.errors import InvalidInputError
from tailwatch.frames import cached, evaluate_once
from tailwatch.settings import FEATURE_COLUMNS

_TOLERANCE = 1e-9
# An outlier adds about five iterations per order of magnitude.
_MAX_ITERATIONS = 300
_INPUT_COLUMNS = [f"x{i}" for i in range(1 + len(FEATURE_COLUMNS))]


class LogisticModel(NamedTuple):
    """Fitted parameters on the original feature scale, and their weighted mean log loss."""

    intercept: float
    coefficients: list[float]
    log_loss: float


def fit_logistic(df: DataFrame, n_positive: int, n_negative: int) -> LogisticModel:
    """Fit a logistic regression to usable labelled rows, giving each class half the weight.

    Raises `InvalidInputError` if the solver does not converge. Separable classes have no minimum,
    so in that case the solver stops once the loss no longer decreases noticeably.
    """
    quantiles_df = df.agg(
        *[F.percentile_approx(name, [0.05, 0.5, 0.95]) for name in FEATURE_COLUMNS]
    )
    p05, median, p95 = np.array(quantiles_df.first()).T
    spread = np.where(p95 > p05, p95 - p05, 1.0)
    scaled = [
        (F.col(name) - m) / s
        for name, m, s in zip(FEATURE_COLUMNS, median.tolist(), spread.tolist())
    ]
    weight = F.when(F.col("label") == 1, 0.5 / n_positive).otherwise(0.5 / n_negative)
    # Negate the inputs of positive rows so that every row's loss is ln(1 + exp(theta . x)).
    signed = [(1 - 2 * F.col("label")) * x for x in (F.lit(1.0), *scaled)]

    with cached(
        df.select(weight, *signed).toDF("weight", *_INPUT_COLUMNS)
    ) as design_df:
        theta, step, best_loss = np.zeros(len(_INPUT_COLUMNS)), 0.0, np.inf
        for _ in range(_MAX_ITERATIONS):
            loss, gradient, hessian = _loss_and_derivatives(design_df, theta - step)
            if not loss <= best_loss * (1 + 1e-12):
                step /= 2
                continue
            theta, best_loss = theta - step, loss
            if np.abs(gradient).max() < _TOLERANCE:
                coefficients = theta[1:] / spread
                return LogisticModel(
                    float(theta[0] - coefficients @ median), coefficients.tolist(), loss
                )
            if not np.isfinite(hessian).all():
                break
            scale = np.sqrt(np.where(hessian.diagonal() > 0, hessian.diagonal(), 1))
            step = (
                np.linalg.lstsq(hessian / np.outer(scale, scale), gradient / scale)[0]
                / scale
            )
    raise InvalidInputError(
        "the logistic model does not converge; look for absurd feature values"
    )


def _loss_and_derivatives(design_df: DataFrame, theta: np.ndarray) -> tuple:
    error = F.expr(
        " + ".join(
            f"{value!r}D * {x}" for value, x in zip(theta.tolist(), _INPUT_COLUMNS)
        )
    )
    column_pairs = combinations_with_replacement(_INPUT_COLUMNS, 2)
    # Express all terms using exp(-|error|) to avoid overflow.
    loss, *sums = (
        evaluate_once(design_df, error=error, small=F.exp(-F.abs(error)))
        .selectExpr(
            "*",
            "weight * if(error > 0, 1, small) / (1 + small) AS slope",
            "weight * small / pow(1 + small, 2) AS curvature",
        )
        .selectExpr(
            "sum(weight * (greatest(error, 0) + log1p(small)))",
            *[f"sum(slope * {x})" for x in _INPUT_COLUMNS],
            *[f"sum(curvature * {x} * {y})" for x, y in column_pairs],
        )
        .first()
    )
    hessian = np.empty((len(theta), len(theta)))
    upper_indices = np.triu_indices(len(theta))
    hessian[upper_indices] = hessian.T[upper_indices] = sums[len(theta) :]
    return loss, np.array(sums[: len(theta)]), hessian
