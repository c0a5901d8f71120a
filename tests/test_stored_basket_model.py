"""Tests for training the reorder model once and scoring with the saved model."""

from dataclasses import replace

import pandas as pd
import pyarrow.compute as pc
import pytest
from foldwright.plans.baskets import stored_model
from foldwright.plans.baskets.features import candidate_features
from foldwright.plans.baskets.lists import THRESHOLD
from foldwright.runtime.workspace import materialize
from tests.support import collect_sorted_rows, write_tables

KEY_COLUMNS = ["order_id", "product_id"]


@pytest.fixture(scope="module")
def candidates(spark, tiny):
    return materialize(candidate_features(spark, tiny))


def test_predicts_all_prior_products_when_there_are_no_train_orders(spark, tmp_path):
    orders = [
        (1, 1, "prior", 1, 0, 9),
        (2, 1, "test", 2, 0, 9),
        (3, 2, "test", 1, 0, 9),
    ]
    lines = [(1, 5, 1, 0, "prior")]
    location = write_tables(
        tmp_path, basket_orders=orders, basket_lines=lines, basket_products=[]
    )
    product_lists_df = stored_model.stored_model_job(spark, location)
    actual = collect_sorted_rows(
        product_lists_df.select("order_id", "products", "model_version")
    )
    assert actual == [(2, "5", 1), (3, "None", 1)]
