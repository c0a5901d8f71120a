"""Skew-tolerant joins against lookup tables.

Adaptive query execution (AQE) cannot split a skewed join whose lookup side was just aggregated
on the join key, which is typical for statistics and encoders, so this module salts hot keys.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr, lit

from foldwright.functions.expressions import alias_columns, quoted
from foldwright.runtime.sizing import fits_broadcast, copartition_for_join

HOT_KEY_ROWS_SETTING = "spark.foldwright.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000
SAMPLED_ROWS_PER_HOT_KEY = 100

# Caps the size of the hot-key broadcast. Any key ranked beyond this many per task has less than
# a tenth of an average task's input, so it cannot overload a task.
HOT_KEYS_PER_TASK = 10


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], row_weight: int = 1
) -> DataFrame | None:
    """Return the keys with too many rows for one task, marked for broadcast, or None if none exist.

    ``_ways`` is the number of salt buckets for each key. Counts are estimated from a sample,
    which only affects partitioning and never changes the result. ``row_weight`` is the number
    of output rows per input row.
    """
    spark = df.sparkSession
    threshold = int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    rows_per_task = max(1, threshold // row_weight)
    fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / rows_per_task)
    hot_keys = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(*alias_columns(_ways=f"ceil(count(*) / {rows_per_task * fraction}D)"))
        .filter("_ways > 1")
        .orderBy(desc("_ways"))
        .limit(HOT_KEYS_PER_TASK * _get_shuffle_partitions(df))
        .withColumn("_ways", expr(f"least(_ways, {_get_shuffle_partitions(df)})"))
        .toArrow()
    )
    return broadcast(spark.createDataFrame(hot_keys)) if hot_keys.num_rows else None


def join_on(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    match_nulls: bool,
) -> DataFrame:
    """Equi-join on ``keys``, keeping the left key columns. Null-safe if ``match_nulls`` is set."""
    key_aliases = {key: f"_key{index}" for index, key in enumerate(keys)}
    operator = "<=>" if match_nulls else "="
    condition = " AND ".join(
        f"{quoted(key)} {operator} {alias}" for key, alias in key_aliases.items()
    )
    joined_df = left_df.join(
        right_df.withColumnsRenamed(key_aliases), expr(condition), how
    )
    return joined_df.drop(*key_aliases.values())


def _add_salt(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    hot_keys: DataFrame,
    salt_source: str,
) -> tuple[DataFrame, DataFrame]:
    """Assign a ``_salt`` to each row of ``df`` and replicate lookup rows for each salt of their key."""

    def with_salt(side_df: DataFrame, salt_expr: str) -> DataFrame:
        joined_df = join_on(side_df, hot_keys, keys, "left", match_nulls=True)
        return joined_df.withColumn("_salt", expr(salt_expr)).drop("_ways")

    return (
        with_salt(df, f"pmod({salt_source}, coalesce(_ways, 1))"),
        with_salt(lookup_df, "explode(sequence(0, coalesce(_ways, 1) - 1))"),
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
    key_source: DataFrame | None = None,
    bounded: bool = False,
    hashed: bool = False,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which is expected to have few rows per key.

    The lookup table is broadcast if it is small enough. Otherwise both sides are shuffled, with
    hot keys salted across several tasks and their lookup rows replicated to each.

    Args:
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        match_nulls: whether to use null-safe equality on the join keys.
        key_source: a DataFrame with the same keys as ``df`` that is cheaper to sample.
        bounded: choose the number of shuffle partitions from the input sizes.
        hashed: with ``bounded``, use a shuffled hash join to avoid sorting. Each task holds its
            partition of the lookup table in memory, so the table should be narrow.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"a lookup keeps rows of its left side only, not {how!r}")
    if fits_broadcast(lookup_df):
        return join_on(df, broadcast(lookup_df), keys, how, match_nulls=match_nulls)
    hot_keys = find_hot_keys(df if key_source is None else key_source, keys)
    if hot_keys is not None:
        # Salting by partition ID also spreads exact duplicates and, unlike a random salt, is
        # deterministic across task retries.
        df, lookup_df = _add_salt(df, lookup_df, keys, hot_keys, "spark_partition_id()")
        keys = [*keys, "_salt"]
    if bounded:
        df, lookup_df = copartition_for_join(df, lookup_df, keys, hashed=hashed)
    joined_df = join_on(df, lookup_df, keys, how, match_nulls=match_nulls)
    return joined_df if hot_keys is None else joined_df.drop("_salt")


def fan_out_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    row_id: str,
    hot_keys: DataFrame | None,
) -> DataFrame:
    """Inner-join ``df``, which is unique on ``row_id``, to a table with many possible matches per row.

    The skew is in the join output, which AQE cannot anticipate. ``hot_keys`` is therefore the
    result of :func:`find_hot_keys` on ``df``, weighted by matches per row. Those keys are salted
    and explicitly repartitioned to spread their output across tasks.
    """
    if hot_keys is None:
        return join_on(df, lookup_df, keys, "inner", match_nulls=False)
    left_df, right_df = (
        side_df.repartition(_get_shuffle_partitions(df), *keys, "_salt")
        for side_df in _add_salt(
            df, lookup_df, keys, hot_keys, f"xxhash64({quoted(row_id)})"
        )
    )
    return join_on(
        left_df, right_df, [*keys, "_salt"], "inner", match_nulls=False
    ).drop("_salt")


def with_membership_flag(
    df: DataFrame, members_df: DataFrame, keys: Sequence[str], flag_column: str
) -> DataFrame:
    """Add ``flag_column``: 1 if the key is in ``members_df``, else 0. Assumes unique keys in ``df``."""
    flags_df = members_df.select(*keys).distinct().withColumn(flag_column, lit(1))
    df, flags_df = copartition_for_join(df, flags_df, keys, hashed=True)
    return join_on(df, flags_df, keys, "left", match_nulls=False).fillna(
        {flag_column: 0}
    )
