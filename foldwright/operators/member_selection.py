"""Selection of the least correlated models for a blend, using branch and bound.

Subsets are extended one model at a time. Each tracks every model's summed correlation with its
members, so a step costs one addition per candidate. A greedy search from every model quickly finds
an upper bound. The exact search then prunes partial subsets that cannot match or improve on it.
"""

from math import comb

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from foldwright.functions.expressions import alias_columns
from foldwright.operators.joins import lookup_join
from foldwright.runtime.workspace import materialize

# Mean correlations within this tolerance are treated as equal.
TOLERANCE = 1e-9


def _build_correlation_rows(correlations: DataFrame) -> DataFrame:
    """Return each model's ``index`` in name order and its correlation ``row``, null on the diagonal."""
    entry = "struct(model_b, if(model_a <> model_b, correlation, NULL) AS value)"
    return correlations.groupBy("_group", col("model_a").alias("model")).agg(
        *alias_columns(
            index="count_if(model_b < model_a)",
            row=f"sort_array(collect_list({entry})).value",
        )
    )


def _steps(subsets: DataFrame) -> DataFrame:
    """Explode each subset into one row per candidate model; ``add`` is its change to the total."""
    return subsets.selectExpr("*", "posexplode(sums) AS (index, add)").filter(
        "add IS NOT NULL"
    )


def _extend_subsets(candidates: DataFrame, models: DataFrame) -> DataFrame:
    return lookup_join(candidates, models, ["_group", "index"], "inner").select(
        "_group",
        *alias_columns(
            members="array_append(members, model)",
            last="index",
            total="total + add",
            sums="zip_with(sums, row, (sum, value) -> sum + value)",
        ),
    )


def _greedy_totals(
    singletons: DataFrame, models: DataFrame, subset_size: int
) -> DataFrame:
    """Return each group's minimum total from greedily adding the least correlated model."""
    subsets = singletons
    for _ in range(subset_size - 1):
        best_candidates = subsets.selectExpr(
            "*", "array_min(sums) AS add", "array_position(sums, add) - 1 index"
        )
        subsets = materialize(_extend_subsets(best_candidates, models))
    return subsets.groupBy("_group").agg(*alias_columns(to_beat="min(total)"))


def find_least_correlated_subsets(
    correlations: DataFrame, subset_size: int, group_column: str
) -> DataFrame:
    """Find the ``members`` with the lowest mean pairwise correlation (``agreement``) per group.

    ``correlations`` must have a ``correlation`` for every ordered ``model_a``, ``model_b`` pair in
    a group. A subset of ``subset_size`` models is valid only if it has no null correlations. Names
    are sorted by code point, and ties are broken by name. A group with no valid subset returns all
    its models and a null agreement.
    """
    if subset_size < 2:
        raise ValueError("agreement takes at least two members")
    models = materialize(
        _build_correlation_rows(correlations.withColumnRenamed(group_column, "_group"))
    )
    subsets = models.selectExpr(
        "_group", "array(model) members", "index last", "0D total", "row sums"
    )
    group_summary = models.groupBy("_group").agg(
        *alias_columns(
            all_models="sort_array(collect_list(model))", lowest="min(array_min(row))"
        )
    )
    upper_bounds = _greedy_totals(subsets, models, subset_size)
    bounds = materialize(
        group_summary.drop("all_models").join(upper_bounds, "_group", "left")
    )

    num_pairs = comb(subset_size, 2)
    for remaining in reversed(range(subset_size - 1)):
        # Each remaining member adds at least `least_sum`, and each pair of new members at least `lowest`.
        lower_bound = (
            f"total + add + {remaining} * least_sum + {comb(remaining + 1, 2)} * lowest"
        )
        bounded_subsets = lookup_join(
            subsets.selectExpr("*", "array_min(sums) AS least_sum"), bounds, ["_group"]
        )
        candidates = _steps(bounded_subsets).filter(
            f"index > last AND (to_beat IS NULL OR {lower_bound} <= to_beat + {2 * num_pairs * TOLERANCE}D)"
        )
        subsets = materialize(
            _extend_subsets(candidates, models).drop(*([] if remaining else ["sums"]))
        )

    subsets = subsets.withColumn("agreement", col("total") / num_pairs)
    min_agreements = materialize(
        subsets.groupBy("_group").agg(*alias_columns(least="min(agreement)"))
    )
    best_subsets = (
        lookup_join(subsets, min_agreements, ["_group"])
        .filter(f"agreement <= least + {TOLERANCE}D")
        .groupBy("_group")
        .agg(F.min(struct("members", "agreement")).alias("first"))
    )
    return group_summary.join(best_subsets, "_group", "left").select(
        col("_group").alias(group_column),
        *alias_columns(
            members="coalesce(first.members, all_models)", agreement="first.agreement"
        ),
    )
