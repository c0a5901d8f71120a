"""DataFrame size estimates for partitioning and broadcast decisions."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from foldwright.runtime.workspace import materialize

MIN_TASK_BYTES = 64 * 1024
FULL_TASK_BYTES = 32 * 1024 * 1024

# Target on-disk input size per sort, join or aggregation task. Narrow rows of integers take
# about 50x their Parquet size in a hash table.
TASK_BYTES_SETTING = "spark.foldwright.taskInputBytes"
DEFAULT_TASK_BYTES = 4 * 1024 * 1024


def estimated_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate: file sizes for tables, an overestimate after joins."""
    return int(str(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def stored_bytes(frame: DataFrame) -> int:
    """Sum the known sizes of a DataFrame's source tables. Joins do not inflate this estimate."""
    leaves = frame._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    ]
    unknown_size = frame.sparkSession._jconf.defaultSizeInBytes()
    return sum(size for size in sizes if size < unknown_size)


def estimate_partition_count(*frames: DataFrame) -> int | None:
    """Return a partition count that bounds the input per task, or None if one task is enough.

    Adaptive query execution only coalesces the configured shuffle partitions; it never adds any.
    """
    spark = frames[0].sparkSession
    max_task_bytes = int(spark.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES)))
    size = sum(map(stored_bytes, frames))
    cores = spark.sparkContext.defaultParallelism
    return (
        cores * math.ceil(size / max_task_bytes / cores)
        if size > max_task_bytes
        else None
    )


def repartition_by_size(frame: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` before a step that holds keys in memory, such as an aggregation.

    Best for high-cardinality keys, where map-side aggregation would barely reduce the shuffle.
    """
    num_partitions = estimate_partition_count(frame)
    return frame if num_partitions is None else frame.repartition(num_partitions, *keys)


def copartition_for_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], *, hashed: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Co-partition both join sides into size-bounded partitions, unless ``left`` needs no shuffle.

    If ``hashed``, hint a shuffle hash join: ``right`` is hashed in memory and nothing is sorted.
    """
    num_partitions = (
        None if fits_broadcast(right) else estimate_partition_count(left, right)
    )
    if num_partitions is None or _is_hash_partitioned(left):
        return left, right
    left = left.repartition(num_partitions, *keys)
    right = right.repartition(num_partitions, *keys)
    return left, right.hint("shuffle_hash") if hashed else right


def _is_hash_partitioned(frame: DataFrame) -> bool:
    partitioning = frame._jdf.queryExecution().sparkPlan().outputPartitioning()
    return partitioning.toString().startswith("hashpartitioning")


def fits_broadcast(frame: DataFrame) -> bool:
    """Whether the frame is known to be within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimated_bytes(frame) <= frame.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def with_reliable_size(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame for accurate size statistics, unless it can already be broadcast.

    Spark estimates an aggregate to be as large as its input, however few groups it has.
    Materializing it exposes its true size, which can avoid shuffling the other side of a join.
    """
    return frame if fits_broadcast(frame) else materialize(frame)


def repartition_if_small(frame: DataFrame, unique_key: str) -> DataFrame:
    """Repartition a small input across the available cores before expensive per-row work.

    Inputs large enough to use all cores through their own file splits are not shuffled.
    """
    cores = frame.sparkSession.sparkContext.defaultParallelism
    size = estimated_bytes(frame)
    if not MIN_TASK_BYTES < size < cores * FULL_TASK_BYTES:
        return frame
    return frame.repartition(min(cores, math.ceil(size / MIN_TASK_BYTES)), unique_key)
