"""Evaluation metrics that compare predictions with ground-truth labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, log, try_divide, when

from foldwright.functions.expressions import ColumnOrName, as_column

MIN_PROBABILITY = 1e-15


def log_loss(true_class_probability: ColumnOrName) -> Column:
    """Compute per-row log loss, clipping the probability to avoid log(0). Nulls are preserved."""
    probability = as_column(true_class_probability)
    clipped = when(probability < MIN_PROBABILITY, MIN_PROBABILITY).otherwise(
        probability
    )
    return 0.0 - log(clipped)


def binary_log_loss(is_positive: Column, probability: ColumnOrName) -> Column:
    """Compute per-row log loss from the predicted probability of the positive class."""
    probability = as_column(probability)
    return log_loss(when(is_positive, probability).otherwise(1 - probability))


def mean_absolute_error(label: ColumnOrName, prediction: ColumnOrName) -> Column:
    """Return an aggregate expression for the mean absolute error."""
    return avg(F.abs(as_column(label) - as_column(prediction)))


def f_score(
    tp: ColumnOrName, fp: ColumnOrName, fn: ColumnOrName, beta: float = 1.0
) -> Column:
    """Compute F-beta from the counts of true positives, false positives and false negatives."""
    weighted_tp = as_column(tp) * (1.0 + beta**2)
    return try_divide(
        weighted_tp, weighted_tp + as_column(fp) + as_column(fn) * beta**2
    )
