"""Selection of the item list that maximizes expected F1.

Items are independently positive with probabilities ``p``. If no item is positive, the ground
truth is the single item ``None``. With ``H`` true positives among the top ``k`` items and ``S``
positives in total, F1 is ``2 H / (k + S)``. Writing ``1 / m`` as the integral of ``t ** (m - 1)``
over 0..1 gives the expectation::

    2 * integral of  t**k * product(1 - p + p t) * sum over i <= k of p[i] / (1 - p[i] + p[i] t)

Also predicting ``None`` multiplies the integrand by ``t``. The integrand is a polynomial, so
Gauss-Legendre quadrature evaluates all ``k`` at once from cumulative sums, in linear memory.
"""

import math

import numpy as np
import pyarrow as pa
from numpy.polynomial.legendre import leggauss
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, arrow_udf, coalesce, lit

from foldwright.functions.expressions import alias_columns
from foldwright.operators.selection import EMPTY_LIST_LABEL

TIE_TOLERANCE = 1e-12

# A single Gauss-Legendre panel with this many nodes is sufficient for this many items.
_NODES_PER_PANEL = 24
_ITEMS_PER_PANEL = 20


def _quadrature(num_items: int) -> tuple[np.ndarray, np.ndarray]:
    """Return quadrature nodes (as ``1 - t``) and weights (summing to 2) for ``num_items`` items.

    The rule is exact with ``num_items + 1`` nodes. For long lists, the integrand is concentrated
    near ``t = 1``, so successively halving the panel width reaches double precision with a
    logarithmic number of nodes.
    """
    roots, weights = leggauss(min(num_items + 1, _NODES_PER_PANEL))
    num_halvings = max(0, math.ceil(math.log2(num_items / _ITEMS_PER_PANEL)))
    bounds = np.append(0, 0.5 ** np.arange(num_halvings, -1, -1))
    widths = np.diff(bounds)[:, None]
    return (bounds[:-1, None] + widths * (1 + roots) / 2).ravel(), (
        widths * weights
    ).ravel()


def _equal_length_curves(p: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute the true-positive term of both F1 curves for ``k >= 1``, for each row of ``p``."""
    k = np.arange(1, p.shape[1] + 1)
    f1_plain = np.zeros_like(p)
    f1_with_none = np.zeros_like(p)
    for one_minus_t, weight in zip(*_quadrature(p.shape[1])):
        product = np.exp(np.log1p(-p * one_minus_t).sum(axis=1, keepdims=True))
        term = np.cumsum(p / (1 - p * one_minus_t), axis=1) * product
        term *= weight * np.exp(k * np.log1p(-one_minus_t))
        f1_plain += term
        f1_with_none += term * (1 - one_minus_t)
    return f1_plain, f1_with_none


def _compute_f1_curves(probabilities: pa.Array, none_probability: pa.Array) -> pa.Array:
    values = probabilities.flatten().to_numpy()
    lengths = probabilities.value_lengths().to_numpy().astype(np.int64)
    starts = np.cumsum(lengths) - lengths
    offsets = np.concatenate([[0], np.cumsum(lengths + 1)])
    k = np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths + 1)
    f1_plain = np.zeros(len(k))
    f1_with_none = 2 * np.repeat(none_probability.to_numpy(), lengths + 1) / (k + 2)
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)[:, None]
        positions = np.arange(length)
        plain_term, with_none_term = _equal_length_curves(
            values[starts[rows] + positions]
        )
        f1_plain[offsets[rows] + 1 + positions] = plain_term
        f1_with_none[offsets[rows] + 1 + positions] += with_none_term
    list_offsets = offsets.astype(np.int32)
    list_arrays = [
        pa.ListArray.from_arrays(list_offsets, curve)
        for curve in (f1_plain, f1_with_none)
    ]
    return pa.StructArray.from_arrays(list_arrays, ["f1_plain", "f1_with_none"])


def f1_curves(probabilities: str, none_probability: Column | None = None) -> Column:
    """Return expected F1 for the top 0, 1, ... items as arrays ``f1_plain`` and ``f1_with_none``.

    A non-null ``none_probability`` overrides the implied probability that no item is positive,
    for callers that model it separately.
    """
    implied_probability = aggregate(
        probabilities, lit(1.0), lambda acc, p: acc * (1 - p)
    )
    curves_udf = arrow_udf(
        _compute_f1_curves,
        "struct<f1_plain: array<double>, f1_with_none: array<double>>",
    )
    return curves_udf(
        probabilities, coalesce(lit(none_probability), implied_probability)
    )


def with_best_f1_choice(
    ranked_df: DataFrame, none_probability: Column | None = None
) -> DataFrame:
    """Add ``best_k``, ``with_none`` and ``expected_f1`` for the best cutoff of ranked candidates.

    ``items`` holds the selection as a space-separated string. Ties within ``TIE_TOLERANCE`` prefer
    lists that include ``None``, then shorter lists.
    """
    f1_scores = "concat(_curves.f1_with_none, _curves.f1_plain)"
    is_near_best = f"transform(_choices, value -> value >= _best - {TIE_TOLERANCE})"
    selected_items = "CAST(slice(candidates, 1, best_k) AS ARRAY<STRING>)"
    return (
        ranked_df.withColumn("_curves", f1_curves("probabilities", none_probability))
        .selectExpr("*", f"{f1_scores} AS _choices", "size(candidates) + 1 AS _lengths")
        # Explode a single-element array so the maximum is not recomputed for every choice.
        .selectExpr("*", "explode(array(array_max(_choices))) AS _best")
        .selectExpr("*", f"int(array_position({is_near_best}, true)) - 1 AS _choice")
        .select(
            *ranked_df.columns,
            *alias_columns(
                best_k="_choice % _lengths",
                with_none="_choice < _lengths",
                expected_f1="_choices[_choice]",
            ),
        )
        .selectExpr(
            "*",
            f"concat_ws(' ', if(with_none, '{EMPTY_LIST_LABEL}', NULL), {selected_items}) AS items",
        )
    )
