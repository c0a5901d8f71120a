"""Tests that stages holding keys in memory use more tasks on larger inputs, with the same results."""

import re

import pytest

from foldwright.plans.baskets import duckdb_sql as basket_sql
from foldwright.plans.baskets import inputs, statistics, upkeep
from foldwright.runtime.sizing import TASK_BYTES_SETTING
from foldwright.sources.keyed_table import KeyedTable
from foldwright.streaming import baskets as basket_streams
from foldwright.streaming import duckdb_sql as stream_sql
from tests.support import assert_matches_sql, get_physical_plan, collect_sorted_rows


@pytest.fixture(autouse=True)
def small_tasks(configure):
    configure({TASK_BYTES_SETTING: "20000", "spark.sql.shuffle.partitions": "2"})


def get_shuffle_partition_counts(df, *keys: str) -> list[int]:
    """Return the partition count of each shuffle that hash-partitions on exactly these keys."""
    keys_pattern = "".join(rf"{key}#\w+, " for key in keys)
    return [
        *map(
            int,
            re.findall(
                rf"hashpartitioning\({keys_pattern}(\d+)\)", get_physical_plan(df)
            ),
        )
    ]


def test_split_check_bounds_partition_size(spark, small):
    checks_df = inputs.split_check(spark, small)
    assert (
        min(
            get_shuffle_partition_counts(checks_df, "order_id", "product_id")
            + get_shuffle_partition_counts(checks_df, "order_id")
        )
        > 2
    )
    assert_matches_sql(checks_df, small, basket_sql.SPLIT_CHECK)


def test_product_stats_bounds_join_and_aggregation_partition_size(
    spark, small, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    stats_df = statistics.product_stats(spark, small)
    assert min(get_shuffle_partition_counts(stats_df, "user_id", "product_id")) > 2
    assert min(get_shuffle_partition_counts(stats_df, "order_id")) > 2
    assert_matches_sql(stats_df, small, basket_sql.PRODUCT_STATS)


def test_user_product_sets_bounds_partition_size(spark, small):
    product_sets_df = statistics.user_product_sets(spark, small)
    assert max(get_shuffle_partition_counts(product_sets_df, "user_id")) > 2
    assert_matches_sql(product_sets_df, small, basket_sql.USER_PRODUCT_SETS)


def test_user_stats_bounds_partition_size(spark, small):
    stats_df = statistics.user_stats(spark, small)
    assert min(get_shuffle_partition_counts(stats_df, "user_id", "product_id")) > 2
    assert max(get_shuffle_partition_counts(stats_df, "user_id")) > 2
    assert_matches_sql(stats_df, small, basket_sql.USER_STATS)


def test_large_micro_batch_write_uses_more_tasks_than_buckets(spark, small, tmp_path):
    history_df = basket_streams.user_product_history(spark, small, str(tmp_path))
    assert len(list(tmp_path.glob("*/purchases/layers/*/*/*.parquet"))) > 2
    assert_matches_sql(history_df, small, stream_sql.USER_PRODUCT_HISTORY)


def test_reading_large_layers_bounds_partition_size(spark, tmp_path, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    table = KeyedTable(spark, str(tmp_path), "key BIGINT, n BIGINT", ["key"])
    for batch_id, start_key in (("one", 0), ("two", 2000)):
        batch_df = spark.range(start_key, start_key + 4000).selectExpr(
            "id AS key", "1L AS n"
        )
        table.merge(batch_df, batch_id, {"n": "sum(n)"})
    assert min(get_shuffle_partition_counts(table.read(), "key")) > 2
    assert collect_sorted_rows(table.read()) == [
        (key, 1 + (2000 <= key < 4000)) for key in range(6000)
    ]


def test_large_history_merge_uses_more_tasks_than_buckets(spark, small, tmp_path):
    history_df = upkeep.history_merge(spark, small, str(tmp_path))
    layer_dirs = tmp_path.glob("user_products/layers/*")
    assert min(len(list(layer_dir.glob("*/*.parquet"))) for layer_dir in layer_dirs) > 2
    assert_matches_sql(history_df, small, basket_sql.MERGED_HISTORY)


def test_grouped_distinct_count_bounds_partition_size(spark, small):
    lines_df = statistics.lines_with_product_stats(spark, small)
    assert (
        min(
            get_shuffle_partition_counts(lines_df, "product_id", "line_set", "order_id")
        )
        > 2
    )
    assert_matches_sql(lines_df, small, basket_sql.LINES_WITH_PRODUCT_STATS)


def test_large_layer_keys_are_not_broadcast(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "key BIGINT, n BIGINT", ["key"])
    for start_key in (0, 4000):
        batch_df = spark.range(start_key, start_key + 8000).selectExpr(
            "id AS key", f"{start_key}L AS n"
        )
        table.upsert(batch_df, f"from{start_key}")
    assert "Broadcast" not in get_physical_plan(table.read())
    assert collect_sorted_rows(table.read()) == [
        (key, 4000 * (key >= 4000)) for key in range(12_000)
    ]
