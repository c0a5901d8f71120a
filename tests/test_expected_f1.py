"""Tests for expected F1 against brute-force enumeration and exact convolutions."""

import itertools
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import array_repeat, lit

from foldwright.operators.expected_f1 import f1_curves
from foldwright.plans.baskets import lists
from foldwright.plans.baskets.evaluation import best_f1_scores
from tests.support import (
    read_csv_folder,
    read_input,
    collect_sorted_rows,
    get_run_folder,
    write_tables,
)


def compute_expected_f1_brute_force(
    probabilities: list[float], k: int, with_none: bool
) -> float:
    predicted = set(range(k)) | ({None} if with_none else set())
    expected_f1 = 0.0
    for outcome in itertools.product([False, True], repeat=len(probabilities)):
        outcome_probability = math.prod(
            p if purchased else 1 - p for p, purchased in zip(probabilities, outcome)
        )
        ground_truth = {
            item for item, purchased in enumerate(outcome) if purchased
        } or {None}
        expected_f1 += (
            outcome_probability
            * 2
            * len(predicted & ground_truth)
            / (len(predicted) + len(ground_truth))
        )
    return expected_f1


def load_candidates_by_order(location: str) -> dict[int, list[tuple[int, float]]]:
    max_scores_by_order = defaultdict(dict)
    for row in read_input(location, "basket_scores").to_pylist():
        product_scores = max_scores_by_order[row["order_id"]]
        product_id = row["product_id"]
        product_scores[product_id] = max(
            product_scores.get(product_id, 0), row["prediction"] or 0
        )
    return {
        order_id: sorted(
            [item for item in product_scores.items() if item[1] > 0.036],
            key=_rank_sort_key,
        )
        for order_id, product_scores in max_scores_by_order.items()
    }


def _rank_sort_key(candidate: tuple[int, float]) -> tuple[float, int]:
    return -candidate[1], candidate[0]


def test_f1_curves_match_brute_force(spark, odd, as_on_a_cluster):
    expected = [
        (
            order_id,
            k,
            *[
                compute_expected_f1_brute_force([p for _, p in ranked], k, with_none)
                for with_none in (False, True)
            ],
        )
        for order_id, ranked in sorted(load_candidates_by_order(odd).items())
        for k in range(len(ranked) + 1)
    ]
    actual = collect_sorted_rows(lists.expected_f1_curves(spark, odd))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    np.testing.assert_allclose(
        [r[2:] for r in actual], [r[2:] for r in expected], 0, 1e-13
    )


def test_best_f1_selection_matches_brute_force(spark, odd, tmp_path):
    selections = {
        row.order_id: row
        for row in lists.best_f1_job(spark, odd, str(tmp_path)).collect()
    }
    candidates = load_candidates_by_order(odd)
    assert selections.keys() == candidates.keys()
    for order_id, ranked in candidates.items():
        f1_scores = {
            (with_none, k): compute_expected_f1_brute_force(
                [p for _, p in ranked], k, with_none
            )
            for with_none in (True, False)
            for k in range(len(ranked) + 1)
        }
        with_none, k = next(
            option
            for option, f1 in f1_scores.items()
            if f1 >= max(f1_scores.values()) - 1e-12
        )
        products = ["None"] * with_none + [
            str(product_id) for product_id, _ in ranked[:k]
        ]
        assert selections[order_id][1:4] == (" ".join(products), k, with_none)
        assert selections[order_id].expected_f1 == pytest.approx(
            f1_scores[with_none, k], abs=1e-13
        )

    csv_output = read_csv_folder(
        get_run_folder(tmp_path) / "products.csv", dtype=str, na_filter=False
    )
    assert dict(csv_output.to_numpy()) == {
        str(order_id): row.products for order_id, row in selections.items()
    }


def test_selections_are_evaluated_against_reordered_products(spark, odd):
    lines = read_input(odd, "basket_lines").to_pandas()
    lines = lines.query("line_set == 'train' and reordered == 1")
    orders = read_input(odd, "basket_orders").to_pandas().query("eval_set == 'train'")
    selections = {
        row.order_id: row.products for row in lists.best_f1_job(spark, odd).collect()
    }
    expected = []
    for order_id in sorted(orders.order_id):
        ground_truth = set(
            lines.product_id[lines.order_id == order_id].astype(str)
        ) or {"None"}
        predicted = set(selections.get(order_id, "None").split())
        confusion_counts = (
            len(predicted & ground_truth),
            len(predicted - ground_truth),
            len(ground_truth - predicted),
        )
        expected.append(
            (
                order_id,
                *confusion_counts,
                2 * confusion_counts[0] / (len(predicted) + len(ground_truth)),
            )
        )
    assert (
        collect_sorted_rows(best_f1_scores(spark, odd).drop("expected_f1")) == expected
    )


def test_best_f1_selection_matches_known_results(spark, tmp_path):
    scores = [
        (1, 8, 0.2),
        (1, 9, 0.3),
        (2, 5, 0.5),
        (2, 4, 0.5),
        (3, 1, 0.05),
        (4, 1, None),
    ]
    selections = collect_sorted_rows(
        lists.best_f1_job(spark, write_tables(tmp_path, basket_scores=scores))
    )
    assert [row[1] for row in selections] == ["None 9", "4 5", "None", "None"]
    assert [row[4] for row in selections] == pytest.approx(
        [0.563333, 0.583333, 0.95, 1], abs=1e-6
    )


@pytest.mark.parametrize(
    ("size", "least"), [(25, 0.04), (300, 0.04), (300, 0.99), (2000, 0.04)]
)
def test_f1_curves_are_numerically_stable_for_long_lists(spark, size, least):
    def compute_poisson_binomial_pmf(probabilities):
        distribution = np.ones(1, np.longdouble)
        for p in probabilities:
            distribution = np.convolve(distribution, [1 - np.longdouble(p), p])
        return distribution

    p = np.sort(np.random.default_rng(size).uniform(least, 1, size))[::-1]
    df = spark.createDataFrame([(p.tolist(),)], "p array<double>")
    curves = df.select(f1_curves("p")).first()[0]
    for k in (1, size // 3, size):
        tp = np.arange(k + 1)[:, None]
        fn = np.arange(size - k + 1)
        joint_pmf = np.outer(
            compute_poisson_binomial_pmf(p[:k]), compute_poisson_binomial_pmf(p[k:])
        )
        f1_plain = (joint_pmf * 2 * tp / (k + tp + fn)).sum()
        f1_with_none = (joint_pmf * 2 * tp / (k + 1 + tp + fn)).sum()
        f1_with_none += 2 * joint_pmf[0, 0] / (k + 2)
        assert curves.f1_plain[k] == pytest.approx(float(f1_plain), abs=1e-13)
        assert curves.f1_with_none[k] == pytest.approx(float(f1_with_none), abs=1e-13)


def test_f1_curves_handle_catalogue_sized_order(spark):
    size = 40_960
    all_ones_df = spark.range(1).select(array_repeat(lit(1.0), size).alias("p"))
    k = np.arange(size + 1)
    curves = all_ones_df.select(f1_curves("p")).first()[0]
    np.testing.assert_allclose(curves.f1_plain, 2 * k / (k + size), 0, 1e-12)


def test_empty_order_probability_can_be_overridden(spark):
    df = spark.createDataFrame([([0.3, 0.2],)], "p array<double>")
    assert df.select(f1_curves("p", lit(0.9))).first()[0].f1_with_none[0] == 0.9
