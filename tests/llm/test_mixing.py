"""Tests for mix targets, pivotal sampling invariants, and independence from row order and partitioning."""

from collections import Counter
from fractions import Fraction
from itertools import count
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, xxhash64

from foldwright.llm.mixing import (
    assign_cyclic_weights,
    mix_sources,
    pivotal_sample,
    plan_mix,
    with_targets,
)
from foldwright.llm.queries import source_mix
from foldwright.llm.rows import ROW_KEY_COLUMNS, row_key, uniform
from tests.llm.corpus import assert_extra_columns_preserved, make_edge_case_rows


def test_pivotal_sample_preserves_total_and_inclusion_probabilities():
    probabilities = [0.1, 0.9, 0.4, 0.4, 0.75, 0.5]
    sizes = [900, 40, 40, 7, 3, 1]
    draws = np.random.default_rng(0).random((20_000, len(sizes))).tolist()
    outcomes = np.array(
        [pivotal_sample(probabilities, sizes, trial_draws) for trial_draws in draws]
    )
    assert (((outcomes > 0) & (outcomes < 1)).sum(axis=1) <= 1).all()
    np.testing.assert_allclose(outcomes @ sizes, np.dot(probabilities, sizes))
    np.testing.assert_allclose(outcomes.mean(axis=0), probabilities, atol=0.012)


def test_pivotal_sample_preserves_probabilities_with_skewed_sizes():
    rng = np.random.default_rng(1)
    sizes = [2000, 900, *rng.integers(40, 160, 80).tolist()]
    probabilities = [0.3, 0.6, *rng.uniform(0.3, 0.7, 80).tolist()]
    draws = rng.random((4000, len(sizes))).tolist()
    outcomes = np.array(
        [pivotal_sample(probabilities, sizes, trial_draws) for trial_draws in draws]
    )
    assert (((outcomes > 0) & (outcomes < 1)).sum(axis=1) <= 1).all()
    np.testing.assert_allclose(outcomes @ sizes, np.dot(probabilities, sizes))
    np.testing.assert_allclose(outcomes.mean(axis=0), probabilities, atol=0.03)


def compute_reference_word_allocation(
    docs: list, rate: Fraction, fan_in: int
) -> dict[int, int]:
    """Allocate one source's words by evaluating its sampling tree sequentially with exact fractions."""
    residual = {doc.doc_id: rate % 1 * doc.size for doc in docs}
    num_leaves = -(-len(docs) // fan_in)
    for level in count():
        pending = {}
        for doc in sorted(docs, key=lambda doc: (-doc.size, doc.doc_id)):
            node = doc.node % num_leaves // fan_in**level
            if (
                residual[doc.doc_id] % doc.size
                and (pivot := pending.setdefault(node, doc)) != doc
            ):
                total = residual[doc.doc_id] + residual[pivot.doc_id]
                lower = max(total - doc.size, 0)
                upper = min(total, pivot.size)
                round_up = doc.draws[level] < (residual[pivot.doc_id] - lower) / (
                    upper - lower
                )
                residual[pivot.doc_id] = upper if round_up else lower
                residual[doc.doc_id] = total - residual[pivot.doc_id]
                del pending[node]
                pending |= {
                    node: row for row in (doc, pivot) if residual[row.doc_id] % row.size
                }
        if fan_in**level >= num_leaves:
            return {
                doc.doc_id: rate // 1 * doc.size + round(residual[doc.doc_id])
                for doc in docs
            }


def test_distributed_sampling_matches_sequential_reference(spark):
    rng = Random(2)
    rows = [
        (n, "w " * int(5 * rng.paretovariate(0.9)), "ab"[n % 4 == 0])
        for n in range(120)
    ]
    documents_df = spark.createDataFrame(
        rows, "doc_id long, text string, source string"
    )
    weights_df = spark.createDataFrame(
        [("a", 1), ("b", 1)], "source string, weight int"
    )
    plan_df = plan_mix(documents_df, weights_df, fan_in=5, max_copies=99)
    draws_df = documents_df.withColumns(row_key("doc_id", "text", "source")).select(
        "doc_id",
        xxhash64("mark", "rank", lit(0)).alias("node"),
        array(
            *[uniform(*ROW_KEY_COLUMNS, lit(0), lit(level)) for level in range(4)]
        ).alias("draws"),
    )
    docs = plan_df.join(draws_df, "doc_id").collect()
    for source in "ab":
        source_docs = [doc for doc in docs if doc.source == source]
        rate = Fraction(sum(doc.size for doc in docs), 2 * source_docs[0].source_size)
        assert {
            doc.doc_id: doc.taken for doc in source_docs
        } == compute_reference_word_allocation(source_docs, rate, 5)


def test_all_sources_meet_targets_regardless_of_size(spark, tiny):
    source_totals = (
        source_mix(spark, tiny)
        .groupBy("source", "target")
        .agg(F.sum("taken"))
        .collect()
    )
    assert (
        max(abs(sampled_words - target) for _, target, sampled_words in source_totals)
        <= 0.51
    )


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark):
    sources_df = spark.createDataFrame(
        zip(["🏠", None, "a", "～", "B", "a"]), "source string"
    )
    weights = dict(assign_cyclic_weights(sources_df, (5, 2, 1)).collect())
    assert weights == {"B": 5, "a": 2, "～": 1, "🏠": 5, None: 2}


def test_excess_is_redistributed_until_no_source_exceeds_cap(spark):
    rows = [(10, 5.0), (80, 2.0), (410, 1.0), (500, 2.0), (0, 5.0)]
    sources_df = spark.createDataFrame(rows, "source_size long, weight double")
    targets = dict(
        with_targets(sources_df, 1.0, 3).select("source_size", "target").collect()
    )
    assert targets == pytest.approx(
        {10: 30, 80: 240, 410: 730 / 3, 500: 1460 / 3, 0: 0}
    )


def test_deep_tree_meets_targets_regardless_of_row_order_and_partitioning(
    spark, as_on_a_cluster
):
    rng = Random(0)
    sources = rng.choices(["hot", "b", "c", None], [6, 1, 2, 2], k=400)
    rows = [(n, "w " * rng.randint(0, 30), source) for n, source in enumerate(sources)]
    weights_df = spark.createDataFrame(
        [("hot", 1), ("b", 9), ("c", 2)], "source string, weight int"
    )
    plan, reordered_plan = (
        plan_mix(df, weights_df, fan_in=8).toPandas().set_index("doc_id").sort_index()
        for input_rows, num_partitions in ((rows, 1), (rows[::-1], 5))
        if (
            df := spark.createDataFrame(
                input_rows, ["doc_id", "text", "source"]
            ).coalesce(num_partitions)
        )
    )
    assert plan.equals(reordered_plan)
    nonempty = plan[plan["size"] > 0]
    assert (
        (
            nonempty.taken / nonempty["size"] - nonempty.target / nonempty.source_size
        ).abs()
        < 1
    ).all()
    for _, source_plan in plan.groupby("source"):
        assert abs(source_plan.taken.sum() - source_plan.target.iloc[0]) <= 0.51
        assert (
            source_plan.taken != source_plan["size"] * source_plan.copies
        ).sum() <= 1
    assert set(nonempty.copies[nonempty.source == "b"]) == {3}
    assert set(plan.copies[plan.source.isna() | (plan["size"] == 0)]) == {0}


def test_mix_matches_plan_for_edge_case_rows(odd_documents):
    weights_df = assign_cyclic_weights(odd_documents, (5, 2, 1))
    plan = plan_mix(odd_documents, weights_df).collect()
    sizes = Counter(
        (row[0], len((row[1] or "").encode().split())) for row in make_edge_case_rows()
    )
    assert Counter((row.doc_id, row.size) for row in plan) == sizes
    targets = {row.source: row.target for row in plan}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in plan))

    mixed_df = mix_sources(odd_documents, weights_df)
    expected = Counter(
        (row.doc_id, row.size) for row in plan for _ in range(row.copies)
    )
    expected += Counter(
        (r.doc_id, r.taken % r.size) for r in plan if r.taken > r.size * r.copies
    )
    actual = mixed_df.select("doc_id", "text").collect()
    assert (
        Counter((doc_id, len(text.encode().split())) for doc_id, text in actual)
        == expected
    )
    assert mixed_df.columns == odd_documents.columns
    assert_extra_columns_preserved(mixed_df)


def test_empty_input_returns_no_rows(no_documents):
    assert (
        plan_mix(no_documents, assign_cyclic_weights(no_documents, (1,))).collect()
        == []
    )
