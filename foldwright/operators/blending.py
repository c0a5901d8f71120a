"""Blending of predictions from multiple models.

Scores are in long format: a ``model`` column, a key and the prediction columns. Predictions are
aligned by key, never by row position, and duplicate rows for a model and key count once.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    lit,
    nvl2,
    try_divide,
    when,
    zeroifnull,
)

from foldwright.functions.expressions import alias_columns, quoted
from foldwright.runtime.workspace import checkpoint


def model_score_agg(model: str, column: str) -> Column:
    """Build an aggregate for one model's score per key, merging duplicates before the shuffle."""
    return F.max(when(col("model") == model, col(column)))


def deduplicate_scores(
    scores: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Select the model, key and score columns and drop duplicate rows."""
    return scores.select("model", key, *columns).distinct()


def average_models(scores: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Compute ``n_models`` and column means per key, ignoring nulls. Expects deduplicated rows."""
    means = {name: f"avg({quoted(name)})" for name in columns}
    return scores.groupBy(key).agg(*alias_columns(n_models="count(*)", **means))


def mean_blend(scores: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Compute ``n_models`` and the unweighted mean across all models for each key."""
    return average_models(deduplicate_scores(scores, key, columns), key, columns)


def subset_blend(
    scores: DataFrame, key: str, subsets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Average each column per key, using the subset of models specified for that column."""
    means = {}
    for column, models in subsets.items():
        values = [model_score_agg(model, column) for model in models]
        total = reduce(add, map(zeroifnull, values))
        non_null_count = reduce(add, [nvl2(value, lit(1), lit(0)) for value in values])
        means[column] = try_divide(total, non_null_count)
    used_models = sorted({model for models in subsets.values() for model in models})
    return (
        scores.filter(col("model").isin(used_models))
        .groupBy(key)
        .agg(*alias_columns(**means))
    )


def weighted_sum(
    values: Mapping[str, Column],
    weights: Mapping[str, float],
    baseline: float = 0.0,
    baseline_weight: float = 0.0,
    *,
    normalize: bool = False,
) -> Column:
    """Return the weighted sum of the values and a constant baseline; null if any value is null.

    The weights are used as given unless ``normalize`` scales them to sum to 1.
    """
    blend = reduce(add, [values[model] * weight for model, weight in weights.items()])
    blend = blend + baseline * baseline_weight
    return blend / (sum(weights.values()) + baseline_weight) if normalize else blend


def weighted_blend(
    scores: DataFrame,
    key: str,
    columns: Sequence[str],
    weights: Mapping[str, float],
    baseline: float = 0.0,
    baseline_weight: float = 0.0,
    *,
    normalize: bool = False,
) -> DataFrame:
    """Compute each column's :func:`weighted_sum` per key over the models in ``weights``."""
    blends = {}
    for column in columns:
        values = {model: model_score_agg(model, column) for model in weights}
        blends[column] = weighted_sum(
            values, weights, baseline, baseline_weight, normalize=normalize
        )
    return (
        scores.filter(col("model").isin(*weights))
        .groupBy(key)
        .agg(*alias_columns(**blends))
    )


def audit_coverage(
    scores: DataFrame,
    key: str,
    columns: Sequence[str],
    expected_models: Sequence[str] = (),
) -> DataFrame:
    """Report whether each model predicts every key in ``scores`` exactly once, with no nulls.

    ``expected_models`` are reported even if they have no rows.
    """
    null_count = " + ".join(f"int({quoted(name)} IS NULL)" for name in columns)
    counts = alias_columns(_rows="count(*)", _gaps=f"sum({null_count})")
    counts_df = checkpoint(scores.groupBy("model", key).agg(*counts))
    expected_df = scores.sparkSession.range(1).select(
        explode(lit(list(expected_models)).cast("array<string>")).alias("model"),
        *alias_columns(_rows="0L", _gaps="0L"),
    )
    num_keys = counts_df.agg(count_distinct(key)).scalar()
    return (
        counts_df.unionByName(expected_df, allowMissingColumns=True)
        .groupBy("model")
        .agg(
            *alias_columns(
                n_rows="sum(_rows)", n_ids=count(key), null_cells="sum(_gaps)"
            )
        )
        .withColumn("missing_ids", num_keys - col("n_ids"))
        .select("model", "n_rows", "n_ids", "missing_ids", "null_cells")
        .selectExpr(
            "*", "n_rows = n_ids AND missing_ids = 0 AND null_cells = 0 AS aligned"
        )
    )
