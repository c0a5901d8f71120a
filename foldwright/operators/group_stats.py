"""Grouped statistics, returned per group or joined back to the input rows.

Statistics are aggregated and then joined, because a window function would shuffle each entire
group to a single task. Rows with a null key are excluded from the aggregation.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    count_distinct,
    lit,
    stddev_samp,
    var_samp,
)

from foldwright.functions.expressions import alias_columns
from foldwright.operators.joins import lookup_join
from foldwright.operators.quantiles import group_medians
from foldwright.runtime.sizing import repartition_by_size, with_reliable_size

Statistic = Callable[[str], Column]

STATISTICS: dict[str, Statistic] = {
    "size": lambda column: count(lit(1)),
    "count": count,
    "nunique": count_distinct,
    "sum": lambda column: coalesce(F.sum(column), lit(0)),
    "mean": avg,
    "min": F.min,
    "max": F.max,
    "std": stddev_samp,
    "var": var_samp,
}


def _require_lists(**parameters: object) -> None:
    for name, value in parameters.items():
        if not isinstance(value, list):
            raise TypeError(f"{name} must be a list, not {type(value).__name__}")
        if not value:
            raise ValueError(f"{name} must not be empty")


def _drop_null_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.dropna(subset=keys)


def group_stats(
    df: DataFrame,
    keys: list[str],
    statistics: Mapping[str, Column | str],
    *,
    attach: bool = False,
    distinct: Sequence[str] = (),
) -> DataFrame:
    """Compute named aggregates for each group.

    Args:
        statistics: aggregate columns or SQL expressions keyed by output name. Grouped-aggregate
            pandas UDFs also work, but they load an entire group and only suit small groups.
        attach: join the statistics back to every input row instead of returning one row per group.
        distinct: high-cardinality columns used in distinct counts. Rows are first repartitioned by
            the group keys and these columns to bound the number of distinct values per task.
    """
    _require_lists(keys=keys)
    valid_df = _drop_null_keys(df, keys)
    if distinct:
        valid_df = repartition_by_size(valid_df, [*keys, *distinct])
    stats_df = valid_df.groupBy(*keys).agg(*alias_columns(**statistics))
    return (
        lookup_join(df, with_reliable_size(stats_df), keys, bounded=True)
        if attach
        else stats_df
    )


def target_stats(
    df: DataFrame,
    keys: list[str],
    targets: list[str],
    statistics: list[str | Statistic],
    *,
    attach: bool = False,
) -> DataFrame:
    """Compute grouped statistics for each target column, named ``<keys>_<statistic>_by_<target>``.

    A statistic is ``median`` (exact), a key of ``STATISTICS``, or a function that maps a column
    name to an aggregate. For a function, its ``__name__`` is used in the output column name.
    """
    _require_lists(keys=keys, targets=targets, statistics=statistics)
    aggregates = {"_rows": "count(*)"}
    median_targets = {}
    output_names = []
    for target in targets:
        for statistic in statistics:
            name = f"{'_'.join(keys)}_{getattr(statistic, '__name__', statistic)}_by_{target}"
            output_names.append(name)
            if callable(statistic):
                aggregates[name] = statistic(target)
            elif statistic in STATISTICS:
                aggregates[name] = STATISTICS[statistic](target)
            elif statistic == "median":
                median_targets[name] = target
            else:
                raise ValueError(f"unknown statistic {statistic!r}")

    stats_df = group_stats(df, keys, aggregates)
    for name, target in median_targets.items():
        medians_df = group_medians(_drop_null_keys(df, keys), keys, target, name)
        stats_df = stats_df.join(medians_df, keys, "left")
    stats_df = stats_df.select(*keys, *output_names)
    return lookup_join(df, with_reliable_size(stats_df), keys) if attach else stats_df
