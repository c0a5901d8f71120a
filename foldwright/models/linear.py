"""Ordinary least squares with an intercept."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from foldwright.functions.expressions import double_literal, quoted
from foldwright.operators.columns import require_columns
from foldwright.operators.profiling import profile_columns
from foldwright.operators.vectors import with_vector


@dataclass(frozen=True)
class LinearModel:
    """An intercept (``level``) plus a weighted sum of centred predictors."""

    level: float | None
    weights: Mapping[str, float]
    centres: Mapping[str, float]

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add a prediction column, which is null if the training set was empty."""
        require_columns(df, list(self.weights))
        terms = [
            f"{double_literal(self.weights[name])} * ({quoted(name)} - {double_literal(centre)})"
            for name, centre in self.centres.items()
        ]
        return df.withColumn(
            output_col, expr(" + ".join([double_literal(self.level), *terms]))
        )


def fit_least_squares(
    df: DataFrame, predictors: Sequence[str], label: str
) -> LinearModel:
    """Fit without regularization, dropping constant predictors and rejecting non-finite inputs.

    Predictors are centred and scaled first. On raw columns of very different magnitudes, such
    as coordinates and room counts, the normal equations would lose most of their precision.
    """
    profile_df = profile_columns(df, [*predictors, label])
    profile = {row.column_name: row for row in profile_df.collect()}
    invalid_cols = [name for name, row in profile.items() if not row.all_finite]
    if invalid_cols:
        raise ValueError(
            f"null, NaN or infinite model inputs in: {', '.join(invalid_cols)}"
        )
    ranges = {
        name: profile[name].max_value - profile[name].min_value
        for name in predictors
        if profile[name].max_value != profile[name].min_value
    }
    means = {name: profile[name].mean_value for name in ranges}
    if not ranges:
        return LinearModel(profile[label].mean_value, {}, {})

    scaled_cols = {
        name: expr(
            f"({quoted(name)} - {double_literal(means[name])}) / {double_literal(scale)}"
        )
        for name, scale in ranges.items()
    }
    # The iteration limits only matter for perfectly collinear predictors, where Spark falls back
    # from Cholesky to a quasi-Newton solver on the same small matrix.
    regression = LinearRegression(
        featuresCol="vector", labelCol=label, solver="normal", maxIter=10_000, tol=1e-16
    )
    model = regression.fit(with_vector(df.withColumns(scaled_cols), list(ranges)))
    weights = {
        name: float(w) / ranges[name] for name, w in zip(ranges, model.coefficients)
    }
    return LinearModel(model.intercept, weights, means)
