"""Tests that Python workers get no null lists, as Spark serializes long runs of them very slowly."""

import pytest

from foldwright.models import boosting
from foldwright.models.boosted_trees import BoostedTrees
from foldwright.models.objectives import SquaredError
from foldwright.models.trees import Tree
from foldwright.operators.vectors import with_vector


@pytest.fixture(scope="module")
def rows(spark):
    """Return a DataFrame with a dense, a sparse and an all-zero vector."""
    data = [(0, 1, 2, 3, 4, 5), (1, 0, 0, 0, 9, 0), (2, 0, 0, 0, 0, 0)]
    return with_vector(
        spark.createDataFrame(data, ["id", *"abcde"]).coalesce(1), "abcde"
    )


def test_scoring_receives_no_null_lists(rows):
    class NullCheckingTrees(BoostedTrees):
        def _margins(self, indices, values):
            assert indices.null_count == 0
            return super()._margins(indices, values)

    tree = Tree(
        [3, None, None], [3.5, None, None], [2, None, None], [None, [1.0], [2.0]]
    )
    scored_df = NullCheckingTrees(SquaredError(), 0.0, 1.0, 3, 0, (tree,)).predict(rows)
    assert sorted(scored_df.select("id", "prediction").collect()) == [
        (0, 2),
        (1, 2),
        (2, 1),
    ]


def test_binning_receives_no_null_lists(rows, monkeypatch):
    class NullCheckingBins(boosting.PredictorBins):
        def codes(self, indices, values):
            assert indices.null_count == 0
            return super().codes(indices, values)

    monkeypatch.setattr(boosting, "PredictorBins", NullCheckingBins)
    learner = boosting.Boosting(
        SquaredError(), rounds=1, rate=1.0, depth=2, leaf_rows=1
    )
    assert learner.fit(rows, ["id"], "id").training_error == 0
