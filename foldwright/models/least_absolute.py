"""Non-negative least absolute deviations (LAD) regression with a certified optimality gap.

Summing rows whose residuals have the same sign preserves their absolute error, and summing any rows
never increases it. Each iteration therefore groups the rows by their residual signs under all
weights tried so far. The group sums give the exact error of the latest weights, and a small LAD
problem whose optimum is a lower bound for all weights. Its solution is tried next, until the error
and the bound converge.
(Park and Klabjan, "An aggregate and iterative disaggregate algorithm", Machine Learning 105, 2016.)
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from foldwright.functions.expressions import double_literal, quoted

# Solver tolerance for the aggregated problem, relative to the L1 norm of the labels.
_PRECISION = 1e-11
_NEWTON_STEPS = 200


class LeastAbsoluteFit(NamedTuple):
    """Fitted ``weights``, their mean absolute ``error``, and its lower bound, ``floor``."""

    weights: list[float]
    error: float | None
    floor: float | None


def solve_in_memory(predictors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Solve for the optimal weights in memory using a log-barrier Newton method."""
    label_norm = np.abs(labels).sum()
    scales = np.abs(predictors).sum(axis=0)
    weights = np.zeros(len(scales))
    nonzero = scales > 0
    if label_norm == 0 or not nonzero.any():
        return weights
    x = predictors[:, nonzero] / scales[nonzero]
    y = labels / label_norm

    def barrier(w: np.ndarray, mu: float) -> float:
        bound = mu + np.hypot(mu, x @ w - y)
        return (bound / mu - np.log(bound)).sum() + (w - np.log(w)).sum()

    w, mu = np.ones(nonzero.sum()), 1.0
    while mu * (2 * len(y) + len(w)) > _PRECISION:
        mu /= 8
        for _ in range(_NEWTON_STEPS):
            residuals = x @ w - y
            smooth_abs = np.hypot(mu, residuals)
            gradient = (x.T @ (residuals / (mu + smooth_abs)) / mu + 1) * w - 1
            hessian_factor = x * w / np.sqrt(smooth_abs * (mu + smooth_abs))[:, None]
            r = np.linalg.qr(np.vstack([hessian_factor, np.eye(len(w))]), "r")
            scaled_grad = np.linalg.solve(r.T, gradient)
            step, decrement = -w * np.linalg.solve(r, scaled_grad), np.linalg.norm(
                scaled_grad
            )
            # Line search: the damped step is always safe; take a longer one if it does better.
            candidates = [
                w + step * alpha for alpha in np.geomspace(1 / (1 + decrement), 1, 4)
            ]
            w = min((c for c in candidates if min(c) > 0), key=lambda c: barrier(c, mu))
            if decrement < 0.1:
                break
    weights[nonzero] = w * label_norm / scales[nonzero]
    return weights


def fit_least_absolute(
    df: DataFrame, predictors: Sequence[str], label: str, tolerance: float = 2e-4
) -> LeastAbsoluteFit:
    """Fit non-negative weights whose error is within a relative ``tolerance`` of the optimum.

    All values must be finite, and ``df`` should be persisted, as it is scanned about 10-20 times.
    The amount of data collected depends on the number of iterations and predictors, not on the row
    count. All weights are 0 for empty input.
    """
    count = df.count()
    if count == 0:
        return LeastAbsoluteFit([0.0] * len(predictors), None, None)
    sums = [F.sum(col(quoted(name)).cast("double")) for name in [*predictors, label]]
    weights = np.full(len(predictors), 1 / len(predictors))
    best = LeastAbsoluteFit([], math.inf, 0.0)
    signs = []
    while True:
        terms = [
            f"{double_literal(w)} * {quoted(name)}"
            for w, name in zip(weights, predictors)
        ]
        signs.append(
            expr(f"{' + '.join(terms)} > {quoted(label)} AS _sign{len(signs)}")
        )
        groups = np.array(sorted(df.groupBy(*signs).agg(*sums).collect()), float)
        if not np.isfinite(groups).all():
            raise ValueError("null, NaN or infinite values cannot be fitted")
        x = groups[:, len(signs) : -1] / count
        y = groups[:, -1] / count
        if (error := float(np.abs(x @ weights - y).sum())) < best.error:
            best = best._replace(weights=weights.tolist(), error=error)
        weights = solve_in_memory(x, y)
        lower_bound = float(np.abs(x @ weights - y).sum())
        if best.error <= lower_bound * (1 + tolerance) + _PRECISION * np.abs(y).sum():
            return best._replace(floor=min(lower_bound, best.error))
