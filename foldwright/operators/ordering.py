"""Exact row positions and running totals without moving a whole group into one task.

Rows are range-partitioned by the sort order, each partition is processed independently,
and a group's sizes in the preceding partitions give its offset. The partitions are checkpointed
because their boundaries come from a sample and must be the same for every consumer.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, spark_partition_id

from foldwright.functions.expressions import ColumnOrName, alias_columns, quoted
from foldwright.operators.joins import find_hot_keys, join_on
from foldwright.runtime.sizing import with_reliable_size
from foldwright.runtime.workspace import checkpoint


def _with_offsets(partition_sizes: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Add each partition's starting ``_offset`` within its group, and the group's ``total``.

    The constant ``_all`` is the grouping key for ungrouped rows. Each window holds only one row
    per partition, regardless of partition size.
    """
    window = Window.partitionBy("_all", *groups)
    offset = F.sum("_size").over(window.orderBy("_slice")) - col("_size")
    return partition_sizes.select(
        "*", *alias_columns(_offset=offset, total=F.sum("_size").over(window))
    )


def with_positions(
    df: DataFrame, order_by: Sequence[ColumnOrName], groups: Sequence[str] = ()
) -> DataFrame:
    """Add each row's zero-based ``position`` in its group, and the group's ``total`` row count.

    Rows that tie on ``order_by`` get consecutive positions. Intended for ungrouped data or a few
    large groups; see :func:`with_row_numbers` for many small ones.
    """
    # Break ties by input partition ID so that many equal rows can still be split across partitions.
    partitioned_df = checkpoint(
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*groups, *order_by, "_origin")
        .sortWithinPartitions(*groups, *order_by)
        .drop("_origin")
        .selectExpr(
            "*",
            "0 AS _all",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() _row",
        )
    )
    keys = ["_all", "_slice", *groups]
    sizes = partitioned_df.groupBy(*keys).agg(
        *alias_columns(_size="count(*)", _first_row="min(_row)")
    )
    return (
        join_on(
            partitioned_df,
            with_reliable_size(_with_offsets(sizes, groups)),
            keys,
            "left",
            match_nulls=True,
        )
        .withColumn("position", expr("_offset + _row - _first_row"))
        .select(*map(quoted, df.columns), "position", "total")
    )


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    weight_col: str,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add the group's exclusive running sum (``before``) and ``total`` of ``weight_col``.

    Rows must be unique on ``groups`` and ``order_by``, as they are after counting values.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(*groups, *order_by).selectExpr(
            "*", "0 AS _all", "spark_partition_id() AS _slice"
        )
    )
    keys = ["_all", "_slice", *groups]
    sizes = partitioned_df.groupBy(*keys).agg(F.sum(weight_col).alias("_size"))
    # Only a partition's first and last groups can span partitions: at most two rows per partition.
    split_groups = _with_offsets(sizes, groups).filter("_size <> total")
    window = Window.partitionBy(*keys)
    running_window = window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local_sums = partitioned_df.select(
        "*",
        *alias_columns(
            _so_far=F.sum(weight_col).over(running_window),
            _local=F.sum(weight_col).over(window),
        ),
    )
    return join_on(
        local_sums, broadcast(split_groups), keys, "left", match_nulls=True
    ).selectExpr(
        *map(quoted, df.columns),
        f"coalesce(_offset, 0) + _so_far - {quoted(weight_col)} AS before",
        "coalesce(total, _local) AS total",
    )


def with_row_numbers(
    df: DataFrame,
    groups: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Add one-based row numbers per group, using a window or, for hot keys, range partitioning.

    The input is read more than once, so materialize it first if it is expensive to compute.
    """
    row_number = (
        F.row_number()
        .over(Window.partitionBy(*groups).orderBy(*order_by))
        .cast("bigint")
    )
    hot_keys = find_hot_keys(df, groups)
    if hot_keys is None:
        return df.withColumn(output_col, row_number)
    regular_df = join_on(df, hot_keys, groups, "left_anti", match_nulls=True)
    skewed_df = join_on(df, hot_keys, groups, "left_semi", match_nulls=True)
    numbered_df = with_positions(skewed_df, order_by, groups).withColumn(
        output_col, expr("position + 1")
    )
    return regular_df.withColumn(output_col, row_number).unionByName(
        numbered_df.drop("position", "total")
    )
