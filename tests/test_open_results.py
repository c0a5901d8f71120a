"""Tests for queries with no SQL equivalent: sketches, random splits and Unicode-normalised terms."""

import math
import re
import unicodedata
from collections import Counter

import numpy as np
import pytest
from foldwright.plans.baskets.duckdb_sql import EXACT_BUYERS
from foldwright.plans.baskets.statistics import approximate_buyers
from foldwright.plans.listings.statistics import approximate_price_medians
from foldwright.plans.questions import features as question_features
from foldwright.plans.questions.duckdb_sql import VOCABULARY
from tests.support import (
    add_file,
    read_input,
    run_sql,
)


@pytest.fixture(params=["small", "odd"])
def location(request) -> str:
    return request.getfixturevalue(request.param)


def write_reversed_copy(location: str, table_name: str, folder) -> str:
    table = read_input(location, table_name)
    add_file(folder, table_name, table.take(np.arange(len(table))[::-1].copy()))
    return str(folder)


def assert_quantile_within_tolerance(
    values: np.ndarray, estimate: float, quantile: float
) -> None:
    rank_tolerance = 0.001 * len(values) + 1
    assert (values < estimate).sum() <= quantile * len(values) + rank_tolerance
    assert (values <= estimate).sum() >= quantile * len(values) - rank_tolerance


def test_buyer_estimates_are_within_five_percent(spark, location):
    exact = (
        run_sql(location, EXACT_BUYERS).to_pandas().set_index("product_id").sort_index()
    )
    approx = (
        approximate_buyers(spark, location)
        .toPandas()
        .set_index("product_id")
        .sort_index()
    )
    assert approx.n_lines.equals(exact.n_lines)
    assert (
        (approx.buyers - exact.buyers).abs() <= np.maximum(0.05 * exact.buyers, 2)
    ).all()


def test_price_medians_are_within_rank_error(spark, location):
    listings = (
        read_input(location, "listings")
        .to_pandas()
        .dropna(subset=["bedrooms", "price"])
    )
    medians = approximate_price_medians(spark, location).collect()
    assert {row.bedrooms: row.n_prices for row in medians} == Counter(listings.bedrooms)
    for row in medians:
        assert_quantile_within_tolerance(
            listings.price[listings.bedrooms == row.bedrooms], row.median_price, 0.5
        )


def assert_frequent_tokens(
    actual, exact_counts: dict[str, int], min_support: float, epsilon: float
) -> None:
    total = sum(exact_counts.values())
    assert {token for token, n in exact_counts.items() if n >= min_support * total} <= {
        r.token for r in actual
    }
    for row in actual:
        assert row.total_tokens == total
        assert exact_counts[row.token] >= (min_support - 2 * epsilon) * total
        assert abs(row.occurrences - exact_counts[row.token]) <= epsilon * total


def test_frequent_question_tokens(spark, location):
    exact_counts = {
        row["token"]: row["occurrences"]
        for row in run_sql(location, VOCABULARY).to_pylist()
    }
    actual = question_features.frequent_tokens(spark, location).collect()
    assert_frequent_tokens(actual, exact_counts, 0.0005, 0.0001)
