"""Selection of one item list per group from scored candidates.

Candidates are deduplicated by group and item before each group is collected, so its size
is bounded by the number of distinct items, however often they were scored.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    isnotnull,
    row_number,
    sort_array,
    when,
)

from foldwright.functions.expressions import alias_columns

EMPTY_LIST_LABEL = "None"


def max_score_per_item(
    scores: DataFrame, group_col: str, item_col: str, score_col: str
) -> DataFrame:
    """Return the maximum score per group and item as ``probability``, or null if unscored."""
    return scores.groupBy(group_col, item_col).agg(
        F.max(score_col).alias("probability")
    )


def top_items(
    scores: DataFrame, group_col: str, item_col: str, score_col: str, limit: int
) -> DataFrame:
    """Return each group's top-scoring items with their ``rank``, breaking ties by ascending item."""
    window = Window.partitionBy(group_col).orderBy(desc("probability"), item_col)
    return (
        max_score_per_item(
            scores.filter(isnotnull(score_col)), group_col, item_col, score_col
        )
        .withColumn("rank", row_number().over(window))
        .filter(f"rank <= {limit:d}")
    )


def ranked_candidates(
    scores: DataFrame, group_col: str, item_col: str, score_col: str, cutoff: float
) -> DataFrame:
    """Return each group's ``candidates`` above the cutoff and their ``probabilities``, best first.

    A group whose scores are all null or too low keeps its row, with empty arrays.
    """
    above_cutoff = col(score_col) > cutoff
    masked_scores = scores.select(
        group_col,
        *alias_columns(
            _item=when(above_cutoff, col(item_col)),
            _score=when(above_cutoff, col(score_col)),
        ),
    )
    entry_sql = (
        "if(_item IS NULL, NULL, struct(-probability AS place, _item, probability))"
    )
    return (
        max_score_per_item(masked_scores, group_col, "_item", "_score")
        .groupBy(group_col)
        .agg(*alias_columns(_ranked=f"sort_array(collect_list({entry_sql}))"))
        .select(
            group_col,
            *alias_columns(
                candidates="_ranked._item", probabilities="_ranked.probability"
            ),
        )
    )


def threshold_lists(
    groups_df: DataFrame,
    scores: DataFrame,
    group_col: str,
    item_col: str,
    score_col: str,
    threshold: float,
) -> DataFrame:
    """Return the ``items`` scoring above the threshold, and ``n_items``, per row of ``groups_df``.

    Items are distinct, ascending and space-separated; the string ``None`` marks an empty list.
    """
    selected_items = (
        scores.filter(col(score_col) > threshold)
        .groupBy(group_col)
        .agg(sort_array(collect_set(item_col)).alias("_chosen"))
    )
    return (
        groups_df.select(group_col)
        .join(selected_items, group_col, "left")
        .select(
            group_col,
            *alias_columns(
                items=f"coalesce(array_join(CAST(_chosen AS ARRAY<STRING>), ' '), '{EMPTY_LIST_LABEL}')",
                n_items="coalesce(array_size(_chosen), 0)",
            ),
        )
    )
