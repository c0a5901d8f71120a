"""Quantiles for groups of any size.

Spark's exact ``percentile`` collects all distinct values of a group in one task. This module
counts the values, ranks them across range partitions and keeps only those at the target ranks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, expr, isnotnull, percentile_approx

from foldwright.functions.expressions import alias_columns, quoted
from foldwright.operators.ordering import with_running_totals


def quantile_neighbours(
    df: DataFrame, groups: Sequence[str], value_col: str, parts: int | str
) -> DataFrame:
    """Return the lower and upper values that bracket each quantile of each group.

    For ``n`` sorted non-null values, edge ``i`` is at position ``i * (n - 1) / parts``. The
    result has one row per group and ``edge_no`` from 0 to ``parts``, with the values
    ``below`` and ``above`` that position and the ``remainder`` of the division. ``parts`` is
    an integer or the name of a grouping column.
    """
    k = quoted(parts) if isinstance(parts, str) else parts
    value_counts = (
        df.select(*groups, col(value_col).cast("double").alias("_value"))
        .filter("_value IS NOT NULL")
        .groupBy(*groups, "_value")
        .agg(*alias_columns(_copies="count(*)"))
    )
    # A value occupies positions before .. before + _copies - 1. It is a bound for every edge
    # that is less than one position away from that range.
    first_edge = f"if(before = 0, 0, ((before - 1) * {k}) div (total - 1) + 1)"
    last_edge = f"if(before + _copies = total, {k}, ((before + _copies) * {k} - 1) div (total - 1))"
    return (
        with_running_totals(value_counts, ["_value"], "_copies", groups)
        .selectExpr("*", f"{first_edge} AS _first", f"{last_edge} AS _last")
        .filter("_first <= _last")
        .withColumn("edge_no", expr("explode(sequence(_first, _last))"))
        .groupBy(*groups, "edge_no")
        .agg(
            *alias_columns(
                below="min(_value)",
                above="max(_value)",
                remainder=f"max(edge_no * (total - 1) % {k})",
            )
        )
    )


def group_medians(
    df: DataFrame, groups: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return the exact median of each group with a non-null value, interpolating even counts."""
    median_bounds = quantile_neighbours(df, groups, value_col, parts=2).filter(
        "edge_no = 1"
    )
    return median_bounds.select(
        *groups, *alias_columns(**{output_col: "(below + above) / 2"})
    )


def approximate_quantiles(
    df: DataFrame, groups: Sequence[str], value_col: str, parts: int, rank_error: float
) -> DataFrame:
    """Estimate quantiles in one pass with a mergeable sketch, within a relative ``rank_error``.

    Returns one row per group and ``edge_no`` from 0 to ``parts``, with the exact ``n_values`` and
    the ``edge``. The two outer edges are the exact minimum and maximum.
    """
    probabilities = [edge_no / parts for edge_no in range(1, parts)]
    inner_edges = percentile_approx(value_col, probabilities, round(1 / rank_error))
    edges = concat(array(F.min(value_col)), inner_edges, array(F.max(value_col)))
    return (
        df.filter(isnotnull(value_col))
        .groupBy(*groups)
        .agg(*alias_columns(n_values="count(*)", _edges=edges))
        .selectExpr("*", "posexplode(_edges) AS (edge_no, edge)")
        .select(*groups, "edge_no", "n_values", "edge")
    )
