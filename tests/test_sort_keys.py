"""Tests that packed sort keys preserve row ordering and avoid sorting the purchase history."""

from itertools import product
from unittest.mock import Mock

import pytest

from foldwright.operators.sort_keys import SortKey
from foldwright.plans.baskets.history import pairs_with_last_order
from foldwright.plans.baskets.upkeep import open_history_table, merge_lines
from tests.support import get_physical_plan


@pytest.fixture(scope="module")
def orders(spark):
    rows = [(1, 7, 2, 9), (2, 7, 2, None), (3, 7, 1, 23), (4, 8, None, 0)]
    return spark.createDataFrame(
        rows, "order_id long, user_id long, order_number int, hour int"
    )


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(order_id, 5, 2, "prior") for order_id in (1, 2, 2, 3, 4, 99)]
    schema = "order_id long, product_id long, add_to_cart_order int, line_set string"
    return spark.createDataFrame(rows, schema)


@pytest.mark.parametrize(
    ("ids", "is_packed"),
    [
        ([None, -5, 0, 10**12], True),
        ([None], True),
        ([-(2**63), 1 - 2**63], True),
        ([2**63 - 2, 2**63 - 1], True),
        ([None, -(2**63), 2**63 - 1], False),
    ],
)
def test_sort_key_preserves_ordering_and_round_trips_values(spark, ids, is_packed):
    rows = [*product([None, -1, 2], ids)]
    df = spark.createDataFrame(rows[::-1], "number int, id long")
    key = SortKey.fit(df, df.columns)
    packed_df = df.selectExpr(f"{key.packed} AS key").orderBy("key")
    unpacked_df = packed_df.selectExpr(f"{key.unpacked('key')} AS own").select("own.*")
    assert (packed_df.dtypes == [("key", "bigint")]) == is_packed
    assert (unpacked_df.dtypes, unpacked_df.collect()) == (df.dtypes, rows)


def test_pairs_with_last_order_avoids_sort_aggregate(lines, orders):
    pairs_df = pairs_with_last_order(lines, orders, "hour", n="count(*)")
    assert "SortAggregate" not in get_physical_plan(pairs_df)
    assert sorted(pairs_df.collect()) == [
        (7, 5, 4, (2, 2, None)),
        (8, 5, 1, (None, 4, 0)),
    ]


def test_merge_lines_avoids_sort_aggregate(spark, lines, orders, tmp_path):
    table = Mock(wraps=open_history_table(spark, str(tmp_path)))
    merge_lines(table, lines, orders, "first")
    assert "SortAggregate" not in get_physical_plan(table.merge.call_args.args[0])
    expected = [(7, 5, 4, 8, 2, 2, "kept"), (8, 5, 1, 2, None, 4, "kept")]
    assert sorted(table.read().collect()) == expected
