"""Tests comparing the generic operators with plain Python on their large-input code paths."""

import math
import statistics
from collections import Counter
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pandas_udf, spark_partition_id

from foldwright.operators import binning, blending, columns, joins, ordering
from foldwright.operators.agreement import model_agreement
from foldwright.operators.group_stats import group_stats, target_stats
from foldwright.operators.quantiles import group_medians
from foldwright.operators.splits import with_ordered_split
from foldwright.operators.vectors import (
    nonzero_entries,
    with_category_index,
    with_vector,
)
from tests.support import get_physical_plan, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

few_examples = settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)


@pytest.fixture
def skewed(spark):
    """900 rows in six partitions: a third are duplicates with key 0 and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 = 1 THEN NULL ELSE id END"
    return spark.range(0, 900, 1, 6).selectExpr(
        f"{key_expr} AS key", "if(id % 3 = 0, 0, id) AS value"
    )


def get_max_partition_rows(df) -> int:
    return max(
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(skewed, how):
    lookup_df = skewed.where("key IS NULL OR key < 400").groupBy("key").count()
    joined_df = joins.lookup_join(skewed, lookup_df, ["key"], how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(lookup_df, "key", how)
    )


def test_lookup_join_spreads_hot_key_duplicates_across_partitions(skewed):
    joined_df = joins.lookup_join(
        skewed, skewed.groupBy("key").count(), ["key"], match_nulls=True
    )
    assert collect_sorted_rows(
        joined_df.where("key IS NULL").select("count").distinct()
    ) == [(150,)]
    assert get_max_partition_rows(joined_df.checkpoint().where("key = 0")) <= 150


def test_fan_out_join_spreads_hot_key_output_from_single_partition(spark):
    left_df = spark.range(0, 90, 1, 1).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    right_df = spark.range(0, 200, 1, 1).selectExpr(
        "id AS item", "if(id > 50, 0, id) AS key"
    )
    hot_keys = joins.find_hot_keys(left_df, ["key"], row_weight=150)
    joined_df = joins.fan_out_join(
        left_df, right_df, ["key"], "id", hot_keys
    ).checkpoint()
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(right_df, "key").select(*joined_df.columns)
    )
    assert get_max_partition_rows(joined_df) < joined_df.count() / 2


def test_lookup_join_respects_broadcast_threshold(spark):
    df = spark.range(50)
    lookup_df = spark.range(5).withColumn("found", lit(True))
    assert "BroadcastHashJoin" not in get_physical_plan(
        joins.lookup_join(df, lookup_df, ["id"])
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1m")
    assert "BroadcastHashJoin" in get_physical_plan(
        joins.lookup_join(df, lookup_df, ["id"])
    )


def test_positions_are_consecutive_across_duplicates_and_avoid_single_partition(skewed):
    positioned_df = ordering.with_positions(skewed, ["value"])
    values = sorted(row.value for row in skewed.collect())
    expected = [(position, value, 900) for position, value in enumerate(values)]
    assert (
        collect_sorted_rows(positioned_df.select("position", "value", "total"))
        == expected
    )
    assert "SinglePartition" not in get_physical_plan(positioned_df)


def test_results_are_unchanged_after_losing_shuffle_output_and_cached_blocks(
    spark, skewed
):
    positioned_df = ordering.with_positions(skewed, ["value"])
    result_df = joins.lookup_join(positioned_df, skewed.groupBy("key").count(), ["key"])
    expected = collect_sorted_rows(result_df)
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert collect_sorted_rows(result_df) == expected


def test_row_numbers_match_window_function_for_hot_and_regular_keys(skewed):
    actual_df = ordering.with_row_numbers(skewed, ["key"], ["value"], "number")
    expected_df = skewed.selectExpr(
        "*", "row_number() OVER (PARTITION BY key ORDER BY value)"
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


@few_examples
@given(
    st.lists(st.tuples(st.integers(0, 3), st.integers(-9, 9)), min_size=1, max_size=60)
)
def test_group_medians_are_exact(spark, rows):
    df = spark.createDataFrame([*rows, (7, None)], "key int, value int")
    expected = {
        key: statistics.median(v for k, v in rows if k == key) for key, _ in rows
    }
    assert dict(group_medians(df, ["key"], "value", "median").collect()) == expected


@few_examples
@given(st.lists(st.integers(-20, 20), min_size=1, max_size=60), st.integers(1, 20))
def test_quantile_edges_interpolate_linearly(spark, values, num_bins):
    rows = [(value / 3,) for value in values] + [(None,), (math.nan,), (math.inf,)]
    bins = binning.fit_quantile_bins(
        spark.createDataFrame(rows, "x double"), {"x": ("x", num_bins)}
    )
    expected = np.quantile(np.array(values) / 3, np.arange(num_bins + 1) / num_bins)
    assert bins["x"].edges == pytest.approx(expected, abs=1e-12)


def test_quantile_edges_separate_adjacent_doubles(spark):
    df = spark.createDataFrame([(1.0,), (math.nextafter(1.0, 2),)], "x double")
    bins = binning.fit_quantile_bins(df, {"x": ("x", 4)})["x"]
    assert collect_sorted_rows(df.select(bins.number("x"))) == [(0,), (3,)]


def test_bins_are_closed_on_the_right(spark):
    def assign_bins(bin_column, values):
        df = spark.createDataFrame([(float(value),) for value in values], "x double")
        return [row[0] for row in df.select(bin_column).collect()]

    equal_width_bins = binning.fit_equal_width_bins(spark.range(11), "id", 5)
    assert assign_bins(equal_width_bins.number("x"), [0, 4, 5, 10]) == [0, 1, 2, 4]
    bin_if_in_range = binning.Bins((1.0, 2.0, 4.0)).number_if_covered("x", lit(False))
    assert assign_bins(bin_if_in_range, [0, 1, 2, 4, 9]) == [None, None, 0, 1, None]
    duplicate_edge_bins = binning.Bins((1.0, 1.0, 1.0, 2.0, 3.0))
    assert assign_bins(duplicate_edge_bins.number("x"), [1, 2, 3]) == [0, 2, 3]
    assert assign_bins(
        duplicate_edge_bins.without_repeats().number("x"), [1, 2, 3]
    ) == [0, 0, 1]
    assert assign_bins(binning.Bins(()).number("x"), [1]) == [None]


@pytest.mark.parametrize(("cut", "train"), [(7, 7), (Fraction(9, 10), 17), (50, 19)])
def test_ordered_split_accepts_row_count_or_fraction(spark, cut, train):
    split_df = with_ordered_split(spark.range(19), ["id"], cut)
    assert collect_sorted_rows(split_df.where("role = 'train'").select("id")) == [
        (n,) for n in range(train)
    ]


def test_group_stats_reject_non_list_arguments_and_unknown_statistics(skewed):
    with pytest.raises(TypeError, match="keys"):
        group_stats(skewed, "key", {"n": "count(*)"})
    with pytest.raises(TypeError, match="targets"):
        target_stats(skewed, ["key"], "value", ["mean"])
    with pytest.raises(TypeError, match="statistics"):
        target_stats(skewed, ["key"], ["value"], ("mean",))
    with pytest.raises(ValueError, match="middle"):
        target_stats(skewed, ["key"], ["value"], ["middle"])


def test_target_stats_attach_to_rows_and_skip_null_keys(spark):
    def spread(column):
        return F.max(column) - F.min(column)

    rows = [
        (1, "a", None),
        (1, "a", None),
        (None, "a", 2.0),
        (2, "a", 1.0),
        (2, "a", 4.0),
    ]
    df = spark.createDataFrame(rows, "k int, j string, v double")
    stats_df = target_stats(
        df, ["k", "j"], ["v"], ["size", "sum", "median", spread], attach=True
    )
    assert stats_df.columns[3:] == [
        f"k_j_{s}_by_v" for s in ("size", "sum", "median", "spread")
    ]
    assert [row[3:] for row in collect_sorted_rows(stats_df)] == [
        (None, None, None, None),
        *[(2, 0.0, None, None)] * 2,
        *[(2, 5.0, 2.5, 3.0)] * 2,
    ]


def test_group_stats_accept_pandas_udf_aggregate(spark):
    @pandas_udf("long")
    def count_ones(values: pd.Series) -> int:
        return int((values == 1).sum())

    df = spark.createDataFrame([(1, 1), (1, 1), (1, 2), (2, 3)], "k int, v int")
    assert collect_sorted_rows(group_stats(df, ["k"], {"ones": count_ones("v")})) == [
        (1, 2),
        (2, 0),
    ]


def test_nonzero_entries_of_dense_and_sparse_vectors(spark):
    rows = [(1.0, 0.0, 2.0, 3.0, 4.0, 5.0), (None, 0.0, math.nan, 0.0, 0.0, 7.0)]
    df = spark.createDataFrame(rows, ", ".join(f"{name} double" for name in "abcdef"))
    entries_df = with_vector(df, df.columns).select(*nonzero_entries("vector"))
    assert collect_sorted_rows(entries_df) == [
        ([0, 2, 3, 4, 5], [1, 2, 3, 4, 5]),
        ([5], [7]),
    ]


def test_category_index_is_unique_and_maps_unknown_values_to_zero(spark):
    df = spark.range(303).selectExpr("nullif(id, 302) AS aisle")
    indexed_df, num_categories = with_category_index(
        df, df.where("aisle < 300"), "aisle"
    )
    expected = {aisle: aisle + 1 for aisle in range(300)} | {300: 0, 301: 0, None: 0}
    assert (dict(indexed_df.collect()), num_categories) == (expected, 301)


def test_blend_weights_can_be_normalised(spark):
    scores_df = spark.createDataFrame(
        [("a", 1, 1.0), ("b", 1, 4.0)], "model string, id int, x double"
    )
    blend_df = blending.weighted_blend(
        scores_df, "id", ["x"], {"a": 2, "b": 1}, 2.0, 1, normalize=True
    )
    assert collect_sorted_rows(blend_df) == [(1, 2.0)]


def test_model_agreement_is_numerically_stable_for_large_scores(spark):
    rows = [
        (m, n, 1e9 + sign * n) for m, sign in (("a", 1), ("b", -1)) for n in range(50)
    ]
    scores_df = spark.createDataFrame(rows, "model string, id int, x double")
    correlations = [
        row[3] for row in collect_sorted_rows(model_agreement(scores_df, "id", "x"))
    ]
    assert correlations == pytest.approx([1, -1, -1, 1], abs=1e-12)


def test_model_agreement_scales_to_many_models(spark, as_on_a_cluster):
    scores_df = spark.range(1100 * 3).selectExpr(
        "string(id DIV 3) AS model",
        "id DIV 6 * 3 + id % 3 AS key",
        "double(id % 3) AS x",
    )
    counts_df = (
        model_agreement(scores_df, "key", "x")
        .groupBy("n", F.round("correlation", 9))
        .count()
    )
    assert collect_sorted_rows(counts_df) == [
        (0, None, 1100 * 1098),
        (3, 1.0, 1100 * 2),
    ]


def test_swapped_pair_augmentation_includes_symmetric_rows(spark):
    pairs_df = spark.createDataFrame([("a", None), ("c", "c")], "x string, y string")
    assert Counter(
        collect_sorted_rows(columns.augment_with_swapped_pairs(pairs_df, [("x", "y")]))
    ) == Counter(
        [("a", None, False), (None, "a", True), ("c", "c", False), ("c", "c", True)]
    )
