"""Tests for ensemble member selection and blend weights against brute-force search."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from foldwright.models.least_absolute import fit_least_absolute, solve_in_memory
from foldwright.operators.member_selection import find_least_correlated_subsets
from tests.support import (
    collect_sorted_rows,
)

MODELS = ["depthwise", "leafwise", "linear"]


def find_best_subset_brute_force(
    names: list[str], corr_matrix: np.ndarray, size: int
) -> tuple:
    mean_correlations = {
        subset: np.mean([corr_matrix[pair] for pair in combinations(subset, 2)])
        for subset in combinations(range(len(names)), size)
    }
    mean_correlations = {
        subset: mean for subset, mean in mean_correlations.items() if not np.isnan(mean)
    }
    if not mean_correlations:
        return names, None
    min_correlation = min(mean_correlations.values())
    best_subset = min(
        subset
        for subset, mean in mean_correlations.items()
        if mean <= min_correlation + 1e-9
    )
    return [names[index] for index in best_subset], pytest.approx(
        mean_correlations[best_subset], abs=1e-13
    )


@pytest.mark.parametrize("size", [2, 3, 5])
def test_selected_members_match_brute_force(spark, size):
    rng = np.random.default_rng(size)
    rows = []
    expected = []
    for group in range(40):
        names = sorted(["Z", "a", "é", "m10", "m9", *"bcdefgh"][: 1 + group % 12])
        corr_matrix = rng.uniform(-1, 1, (len(names),) * 2)
        if group % 2:
            corr_matrix = corr_matrix.round() + rng.uniform(0, 1e-10, corr_matrix.shape)
        corr_matrix[rng.random(corr_matrix.shape) < group % 3 / 5] = np.nan
        corr_matrix = (
            np.triu(corr_matrix, 1) + np.triu(corr_matrix, 1).T + np.eye(len(names))
        )
        rows += [
            (group, names[a], names[b], float(r))
            for (a, b), r in np.ndenumerate(corr_matrix)
        ]
        expected.append(
            (group, *find_best_subset_brute_force(names, corr_matrix, size))
        )
    df = spark.createDataFrame(
        rows, "trial int, model_a string, model_b string, r double"
    )
    correlations_df = df.selectExpr("* EXCEPT (r)", "nanvl(r, NULL) AS correlation")
    assert (
        collect_sorted_rows(
            find_least_correlated_subsets(correlations_df, size, "trial")
        )
        == expected
    )


def compute_min_absolute_error(x: np.ndarray, y: np.ndarray) -> float:
    """Return the minimum MAE. With n weights, an optimum lies where n residuals or weights are 0."""
    constraints = np.vstack([x, np.eye(x.shape[1])])
    rhs = np.append(y, np.zeros(x.shape[1]))
    active_sets = np.array(list(combinations(range(len(constraints)), x.shape[1])))
    weights = (np.linalg.pinv(constraints[active_sets]) @ rhs[active_sets][..., None])[
        ..., 0
    ]
    return np.abs(weights.clip(0) @ x.T - y).mean(axis=1).min()


def problem(seed: int, num_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Generate data with heavy-tailed labels. Some seeds give a zero, duplicate or negated feature."""
    rng = np.random.default_rng(seed)
    x = np.column_stack(
        [rng.normal(0.01, 0.05, (num_rows, 3)), np.full(num_rows, 0.0115)]
    )
    x[:, 2] = [x[:, 2], 0, x[:, 0], -x[:, 1]][seed % 4]
    return x, x @ rng.normal(0.5, 0.7, 4) + rng.standard_cauchy(num_rows) * 0.02 * (
        seed % 5 > 0
    )


def test_in_memory_solver_finds_optimum():
    for seed in range(60):
        x, y = problem(seed, 1 + seed % 14)
        weights = solve_in_memory(x, y)
        assert weights.min() >= 0
        assert (
            np.abs(x @ weights - y).mean() <= compute_min_absolute_error(x, y) + 1e-10
        )


@pytest.mark.parametrize(("seed", "rows"), [(4, 30), (0, 25), (3, 3)])
def test_distributed_solver_converges_within_tolerance(spark, seed, rows):
    x, y = problem(seed, rows)
    df = spark.createDataFrame(
        pd.DataFrame(x, columns=list("abcd")).assign(y=y)
    ).coalesce(2)
    fit = fit_least_absolute(df, list("abcd"), "y")
    min_error = compute_min_absolute_error(x, y)
    assert fit.error == pytest.approx(np.abs(x @ fit.weights - y).mean(), abs=1e-15)
    assert fit.floor - 1e-10 <= min_error and fit.error <= min_error * 1.0002 + 1e-10
