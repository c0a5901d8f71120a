"""Exact-size folds and holdout splits that depend only on the data and a seed."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from foldwright.functions.expressions import ColumnOrName
from foldwright.functions.hashing import shuffle_key
from foldwright.operators.ordering import with_positions


def _is_before_cutoff(cutoff: int | Fraction) -> Column:
    """Check whether ``position`` is below a row count, or a fraction of ``total`` rounded down."""
    if isinstance(cutoff, Fraction):
        return expr(f"position < (total * {cutoff.numerator}) div {cutoff.denominator}")
    if isinstance(cutoff, int):
        return col("position") < cutoff
    raise TypeError("a cut is a number of rows (int) or an exact share (Fraction)")


def with_balanced_folds(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    num_folds: int,
    output_col: str = "fold",
    strata: Sequence[str] = (),
) -> DataFrame:
    """Assign each stratum's rows to folds round-robin, so its fold sizes differ by at most one.

    ``order_by`` sets the assignment order, usually a hash of the key followed by the key.
    """
    numbered_df = with_positions(df, order_by, strata)
    return numbered_df.withColumn(
        output_col, expr(f"int(position % {num_folds})")
    ).drop("position", "total")


def with_ordered_split(
    df: DataFrame, order_by: Sequence[ColumnOrName], cutoff: int | Fraction
) -> DataFrame:
    """Add a one-based ``row_no`` and a ``role``: ``train`` up to the cutoff, then ``valid``."""
    role = when(_is_before_cutoff(cutoff), "train").otherwise("valid")
    return (
        with_positions(df, order_by)
        .withColumns({"row_no": expr("position + 1"), "role": role})
        .drop("position", "total")
    )


def fit_random_split(
    df: DataFrame, key_col: str, cutoff: int | Fraction, seed: int
) -> Column:
    """Return a column that labels rows ``train`` or ``valid`` in an exact-size random split.

    ``key_col`` must be unique. Only the keys are sorted, to find the first one past the cutoff.
    The full rows are then compared with that boundary without a shuffle.
    """
    key_hash = shuffle_key([key_col], seed)
    ranked_keys = with_positions(
        df.select(key_hash.alias("_draw"), key_col), ["_draw", key_col]
    )
    boundary = (
        ranked_keys.filter(~_is_before_cutoff(cutoff)).orderBy("position").first()
    )
    if boundary is None:
        return lit("train")
    precedes_on_tie = (key_hash == boundary["_draw"]) & (
        col(key_col) < boundary[key_col]
    )
    return when((key_hash < boundary["_draw"]) | precedes_on_tie, "train").otherwise(
        "valid"
    )
