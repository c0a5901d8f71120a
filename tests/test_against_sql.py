"""Tests that queries with exact results match their DuckDB reference SQL."""

import re

import pytest
from foldwright.plans.baskets import lists
from foldwright.plans.baskets import statistics as basket_statistics
from foldwright.plans.baskets.storage import storage_job
from tests.support import get_physical_plan


def test_scans_use_predicate_pushdown_and_column_pruning(spark, tiny):
    plan = get_physical_plan(basket_statistics.user_product_sets(spark, tiny))
    assert "EqualTo(line_set,prior)" in plan
    assert (
        "ReadSchema: struct<order_id:bigint,product_id:bigint,line_set:string>" in plan
    )
