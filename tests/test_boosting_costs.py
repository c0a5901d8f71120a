"""Tests that boosting optimizations cut training and scoring costs without changing results."""

import gc
import pickle
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import expr

from foldwright.models import binned_rows, boosting, histogram_trees
from foldwright.models.binned_rows import BinnedRows, Split
from foldwright.models.boosting import Boosting
from foldwright.models.objectives import SquaredError
from foldwright.models.trees import Tree, TreeGrower
from foldwright.operators.vectors import with_vector

LEARNER = Boosting(SquaredError(), rounds=1, rate=0.3, depth=2, row_share=0.8)


@pytest.fixture(scope="module")
def rows(spark):
    df = spark.range(0, 900, 1, 1).selectExpr(
        "id", "rand(1) AS x", "x + rand(2) AS amount"
    )
    return with_vector(df, ["x"]).checkpoint()


def record_calls(monkeypatch, target, name: str) -> list[tuple]:
    """Spy on a function and return a list that records the arguments of each subsequent call."""
    calls, original = [], getattr(target, name)
    monkeypatch.setattr(
        target, name, lambda *args: calls.append(args) or original(*args)
    )
    return calls


@pytest.mark.parametrize("targets", [1, 2, 3])
def test_feature_histograms_share_passes_and_preserve_exact_sums(monkeypatch, targets):
    rng = np.random.default_rng(0)
    bins_per_feature = [32, 2, 300, 16, 8, 32, 5]
    bin_indices = np.array(
        [rng.integers(0, num_bins, 30_000) for num_bins in bins_per_feature], np.uint16
    )
    bin_indices[6, rng.random(30_000) < 0.95] = 3
    terms = rng.integers(-99, 99, (targets, 30_000)) / 8
    sample_mask = rng.random(30_000) < 0.7
    block = BinnedRows.of(bin_indices, np.cumsum([0, *bins_per_feature]))

    sum_calls = record_calls(monkeypatch, binned_rows, "_summed")
    histograms = block.histograms([Split(0, 0, 9)], [2, 1], sample_mask, terms)
    assert [shape[1:] for *_, shape in sum_calls[1:-1]] == [
        (2, 8),
        (16, 32),
        (32,),
        (300,),
    ]
    for slot, node_mask in enumerate(
        [sample_mask & (bin_indices[0] > 9), sample_mask & (bin_indices[0] <= 9)]
    ):
        for sums, term in zip(
            histograms[:, slot], [None, *terms[:, node_mask]], strict=True
        ):
            expected = [
                np.bincount(column[node_mask], term, num_bins)
                for column, num_bins in zip(bin_indices, bins_per_feature)
            ]
            assert sums.tolist() == np.concatenate(expected).tolist()
    assert not block.histograms([], [0], np.zeros(30_000, bool), terms).any()


def test_worker_freezes_imported_objects_to_skip_gc_scans(spark):
    def count_unfrozen_minus_frozen(_) -> int:
        histogram_trees._histograms([], [], [0], False)
        return len(gc.get_objects()) - gc.get_freeze_count()

    assert (
        spark.sparkContext.parallelize([0], 1).map(count_unfrozen_minus_frozen).sum()
        < 0
    )


def test_trials_and_refit_share_cores(spark, rows, monkeypatch):
    standalone_model = LEARNER.fit(rows, ["id"], "amount")
    monkeypatch.setattr(boosting, "MIN_TASK_ROWS", 1)
    grow_calls = record_calls(monkeypatch, TreeGrower, "grow")
    _, refit_model = LEARNER.fit_and_refit(
        [(rows, expr("id % 4 = 0"))], rows, ["id"], "amount"
    )
    half_parallelism = (spark.sparkContext.defaultParallelism + 1) // 2
    assert [blocks.getNumPartitions() for _, blocks, _ in grow_calls] == [
        half_parallelism,
        half_parallelism,
    ]
    assert refit_model.trees == standalone_model.trees


def test_tree_scoring_is_vectorized_without_row_indexing():
    class NonIndexableArray(np.ndarray):
        def __getitem__(self, index):
            raise AssertionError("rows were picked out")

    tree = Tree(
        features=[0, None, 1, None, None],
        tests=[0.5, None, [0, 3], None, None],
        rights=[2, None, 4, None, None],
        values=[None, [1.0], None, [2.0], [3.0]],
    )
    numeric_values = [0.5, np.nan, 1, 1, 1, 1, 1, 1]
    categorical_values = [1, 0, 3, 2, 4, -1, 0.5, np.nan]
    columns = {
        0: np.array(numeric_values).view(NonIndexableArray),
        1: np.array(categorical_values).view(NonIndexableArray),
    }
    assert tree.outputs(columns, 8).ravel().tolist() == [1, 2, 2, 3, 3, 3, 3, 3]
    assert Tree([None], [None], [None], [[4.0, 5.0]]).outputs({}, 2).tolist() == [
        [4, 5],
        [4, 5],
    ]


def test_tree_outputs_are_column_major():
    values = np.arange(9.0).reshape(3, 3)
    bin_indices = np.array([[0, 1, 1, 0]], np.uint8)
    block = {"bins": vars(BinnedRows.of(bin_indices, np.array([0, 2])))}
    binned_tree = histogram_trees.BinnedTree([Split(0, 0, 0)], values, 4)
    unbinned_tree = binned_tree.as_data(
        binned_rows.PredictorBins([np.array([0.5])], ())
    )
    for outputs in (
        binned_tree.outputs(block),
        unbinned_tree.outputs({0: bin_indices[0]}, 4),
    ):
        assert (
            outputs.flags.f_contiguous
            and outputs.tolist() == values[[1, 2, 2, 1]].tolist()
        )


def test_refit_follows_trial_in_batched_rounds(rows, monkeypatch):
    advance_calls = record_calls(monkeypatch, boosting._TrainingState, "advance")
    learner = replace(LEARNER, rounds=6, rate=0.05, patience=2)
    (trial_model,), refit_model = learner.fit_and_refit(
        [(rows, expr("id % 4 = 0"))], rows, ["id"], "amount"
    )
    assert (trial_model.rounds, refit_model.rounds) == (6, 6)
    assert sorted(map(advance_calls.count, set(advance_calls))) == [1, 3]


@pytest.mark.parametrize(("label", "size"), [("id % 3", 1), ("id", 8), ("amount", 8)])
def test_training_and_validation_blocks_store_only_required_data(rows, label, size):
    labelled_df = rows.withColumn("y", expr(label))
    state = boosting._TrainingState(
        LEARNER, ["id"], "y", None, labelled_df, expr("id % 4 = 0")
    )
    stored_rows = state._stored.orderBy("held_out").collect()
    state.finish()
    blocks = [pickle.loads(row.block) for row in stored_rows]
    labels = np.concatenate([block["labels"] for block in blocks])
    assert (labels.itemsize, ["lots" in block for block in blocks]) == (
        size,
        [True, False],
    )
    assert sorted(labels) == sorted(row.y for row in labelled_df.select("y").collect())
