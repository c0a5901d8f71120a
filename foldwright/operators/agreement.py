"""Pairwise model correlations, used to select diverse models for a blend.

Scores stay in long format and are grouped by key. Matrix products reduce each Arrow batch to
the sufficient statistics for its models' correlations, so rows are never replicated per model
and there is no limit on the number of models.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, collect_set, struct

from foldwright.functions.expressions import alias_columns
from foldwright.runtime.workspace import checkpoint

_MOMENT_COLUMNS = ("n", "mean_a", "mean_b", "products", "squares_a", "squares_b")


def _iter_score_matrices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield each batch's model names and key-by-model score matrix, with NaN for missing scores."""
    for batch in batches:
        entries = batch["entries"]
        models, values = entries.flatten().flatten()
        models = models.dictionary_encode()
        scores = np.full((len(entries), len(models.dictionary)), np.nan)
        row_indices = np.repeat(np.arange(len(entries)), entries.value_lengths())
        np.fmax.at(scores, (row_indices, models.indices.to_numpy()), np.asarray(values))
        yield models.dictionary, scores


def _compute_pairwise_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield per-batch means and centred sums for each ordered model pair over its shared keys."""
    for models, scores in _iter_score_matrices(batches):
        is_valid = ~np.isnan(scores)
        indicator = is_valid.astype(float)
        n = indicator.T @ indicator
        # Centre the scores to avoid catastrophic cancellation in the sums of squares.
        model_means = np.nansum(scores, axis=0) / np.maximum(n.diagonal(), 1)
        centred = np.where(is_valid, scores - model_means, 0.0)
        offset = centred.T @ indicator / np.maximum(n, 1)
        mean, squares = (
            model_means[:, None] + offset,
            (centred**2).T @ indicator - n * offset**2,
        )
        for other, has_value in enumerate(is_valid.T):
            min_scores = np.fmin.reduce(scores[has_value], initial=np.inf)
            is_constant = min_scores == np.fmax.reduce(
                scores[has_value], initial=-np.inf
            )
            mean[is_constant, other], squares[is_constant, other] = (
                min_scores[is_constant],
                0.0,
            )
        products = centred.T @ centred - n * offset * offset.T
        a, b = (models.take(index.ravel()) for index in np.indices(n.shape))
        moments = [
            matrix.ravel() for matrix in (n, mean, mean.T, products, squares, squares.T)
        ]
        yield pa.record_batch([a, b, *moments], ["a", "b", *_MOMENT_COLUMNS])


def _compute_correlations(moments: DataFrame) -> DataFrame:
    """Return ``n`` and ``correlation`` for each ordered model pair that co-occurs in a batch.

    Combines within-batch sums with between-batch terms, computed from the deviations of the
    batch means from the overall mean.
    """
    pair_window = "OVER (PARTITION BY a, b)"
    deviations = {
        f"apart_{side}": f"mean_{side} - try_divide(sum(n * mean_{side}) {pair_window}, sum(n) {pair_window})"
        for side in "ab"
    }
    sums_of_squares = {
        f"spread_{side}": f"sum(squares_{side}) + if(min(mean_{side}) FILTER (WHERE n > 0)"
        f" < max(mean_{side}) FILTER (WHERE n > 0), sum(n * pow(apart_{side}, 2)), 0)"
        for side in "ab"
    }
    totals = alias_columns(
        n="bigint(sum(n))",
        products="sum(products + n * apart_a * apart_b)",
        **sums_of_squares,
    )
    clamped = "if(a = b, 1, greatest(-1, least(1, products / (sqrt(spread_a) * sqrt(spread_b)))))"
    correlation = f"if(spread_a > 0 AND spread_b > 0, {clamped}, NULL) AS correlation"
    totals_df = (
        moments.select("*", *alias_columns(**deviations)).groupBy("a", "b").agg(*totals)
    )
    return totals_df.selectExpr("a", "b", "n", correlation)


def model_agreement(scores: DataFrame, key: str, column: str) -> DataFrame:
    """Compute the Pearson correlation of each model pair over the keys that both predict.

    The correlation is null if either model's scores are constant. ``model_mean`` averages the
    correlations of ``model_a``, and ``overall_mean`` averages those means.
    """
    entries_df = scores.groupBy(key).agg(
        collect_set(struct("model", column)).alias("entries")
    )
    schema = ", ".join(
        ["a string", "b string", *[f"{name} double" for name in _MOMENT_COLUMNS]]
    )
    corr_df = checkpoint(
        _compute_correlations(
            entries_df.select("entries").mapInArrow(_compute_pairwise_moments, schema)
        )
    )
    means_df = corr_df.groupBy("a").agg(avg("correlation").alias("model_mean"))
    # Collect the models into one row to generate all pairs, including those that never co-occur.
    models_df = means_df.agg(
        *alias_columns(
            models="collect_list(struct(a, model_mean))", overall_mean="avg(model_mean)"
        )
    )
    return (
        models_df.selectExpr("inline(models)", "models.a AS others", "overall_mean")
        .selectExpr("a", "explode(others) AS b", "model_mean", "overall_mean")
        .join(corr_df, ["a", "b"], "left")
        .select(
            *alias_columns(model_a="a", model_b="b", n="coalesce(n, 0)"),
            *("correlation", "model_mean", "overall_mean"),
        )
    )
