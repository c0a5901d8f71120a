"""Tests for model persistence: tree serialization, resumed training, and scoring from a bundle."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import avg, col, expr, unwrap_udt
from foldwright.models import boosting
from foldwright.models.boosted_trees import BoostedTrees
from foldwright.models.boosting import Boosting
from foldwright.models.objectives import Logistic, Softmax, SquaredError
from foldwright.models.trees import TreeGrower, extract_vector_columns
from foldwright.operators.vectors import with_category_index, with_vector
from foldwright.plans.parcels import stored_model
from foldwright.sources.stored import COMMIT_MARKER
from tests.support import (
    collect_sorted_rows,
    write_tables,
)

LEARNER = Boosting(
    SquaredError(), rounds=7, rate=0.3, depth=3, row_share=0.8, leaf_rows=5
)
HOLDOUT_PREDICATE = "id % 4 = 0"
CODE_COLUMNS = ["grid", "regionidcity_code", "yearbuilt_code", "grid_code", "city_code"]


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@pytest.fixture(scope="module")
def rows(spark):
    """Return training data with sparse and dense vectors whose last feature is categorical."""
    rng = np.random.default_rng(0)
    feature_cols = [f"x{i}" for i in range(9)]
    pdf = pd.DataFrame(
        rng.random((600, 9)) * (rng.random((600, 9)) < 0.5), columns=feature_cols
    )
    pdf["id"], pdf["colour"] = pdf.index, rng.integers(0, 6, 600)
    pdf["amount"] = pdf.x0 + 2 * pdf.x7 + pdf.colour % 2 + rng.normal(0, 0.1, 600)
    pdf["kind"], pdf["flag"] = pdf.amount.clip(0, 2.5) // 1, (pdf.amount > 1.2).astype(
        int
    )
    df = spark.createDataFrame(pdf)
    indexed_df, _ = with_category_index(df, df, "colour")
    return with_vector(indexed_df, feature_cols, ["colour_index"]).checkpoint()


@pytest.fixture
def before_each_tree(monkeypatch):
    """Use three rounds per pass and return a function that installs a training hook.

    The hook is called with each tree's seed before that tree is trained.
    """
    monkeypatch.setattr(boosting, "ROUNDS_PER_PASS", 3)
    original_grow = TreeGrower.grow

    def install_hook(hook):
        def grow_with_hook(self, rows, seed):
            hook(seed)
            return original_grow(self, rows, seed)

        monkeypatch.setattr(TreeGrower, "grow", grow_with_hook)

    return install_hook


def crash_at(crash_seed: int):
    def hook(seed: int) -> None:
        if seed == crash_seed:
            raise SimulatedCrash

    return hook


def test_exported_tree_matches_spark_ml_predictions(rows):
    estimator = DecisionTreeClassifier(
        featuresCol="vector", labelCol="kind", maxDepth=6
    )
    model = TreeGrower(estimator).grow(rows, 0)
    tree = model.as_data()
    vector_struct = unwrap_udt("vector")
    probabilities = vector_to_array("probability")
    scored_df = model.transform(rows).select(
        vector_struct["indices"], vector_struct["values"], probabilities
    )
    indices, values, expected = (
        column.combine_chunks() for column in scored_df.toArrow()
    )
    assert 0 < indices.null_count < len(indices) and list in map(type, tree.tests)
    actual = tree.outputs(
        extract_vector_columns(indices, values, range(10)), len(values)
    )
    assert actual.tolist() == expected.to_pylist()


@pytest.mark.parametrize(
    ("objective", "label"),
    [(SquaredError(), "amount"), (Logistic(), "flag"), (Softmax(3), "kind")],
)
def test_deserialized_model_reproduces_training_error(rows, objective, label):
    learner = replace(LEARNER, objective=objective, rounds=4, predictor_share=0.7)
    model = learner.fit(rows, ["id"], label)
    restored = BoostedTrees.from_json(model.to_json())
    loss_df = restored.with_margin(rows.withColumn("label", col(label))).agg(
        avg(objective.loss())
    )
    assert restored == model
    assert loss_df.first()[0] == pytest.approx(model.training_error, rel=1e-12)
    assert model.training_error < 0.9 * model.curve[0].training
    assert len(set(model.sampled)) > 1 and np.mean(model.sampled) == pytest.approx(
        480, abs=20
    )


def test_resumed_training_produces_same_model(rows, before_each_tree, tmp_path):
    def fit(learner=LEARNER, train_df=rows, progress=str(tmp_path)):
        return learner.fit(
            train_df, ["id"], "amount", expr(HOLDOUT_PREDICATE), progress
        )

    baseline_model = fit(progress=None)
    trained_seeds = []
    before_each_tree(crash_at(6))
    with pytest.raises(SimulatedCrash):
        fit()
    max(tmp_path.glob(f"*/*/{COMMIT_MARKER}")).unlink()

    before_each_tree(trained_seeds.append)
    assert fit() == baseline_model == fit()
    assert fit(replace(LEARNER, rounds=2)).trees == baseline_model.trees[:2]
    assert trained_seeds == [3, 4, 5, 6]
    fit(replace(LEARNER, rounds=1, rate=0.2))
    fit(replace(LEARNER, rounds=1), rows.where("id > 0"))
    assert trained_seeds[4:] == [0, 0]


def test_training_recovers_from_cache_loss_between_checkpoints(
    spark, rows, before_each_tree, monkeypatch
):
    baseline_model = LEARNER.fit(rows, ["id"], "amount")
    checkpoint_calls = []
    original_checkpoint = boosting.checkpoint

    def evict_cached_blocks(seed: int) -> None:
        for rdd_id in spark._jsc.getPersistentRDDs():
            spark._jsc.sc().env().blockManager().master().removeRdd(rdd_id, True)

    before_each_tree(evict_cached_blocks)
    monkeypatch.setattr(
        boosting,
        "checkpoint",
        lambda df: checkpoint_calls.append(1) or original_checkpoint(df),
    )
    assert LEARNER.fit(rows, ["id"], "amount") == baseline_model
    assert len(checkpoint_calls) == 2 + LEARNER.rounds // boosting.ROUNDS_PER_PASS
    assert not spark._jsc.sc().getRDDStorageInfo()


def test_parcels_are_new_with_null_predictions_when_sales_are_empty(spark, tmp_path):
    parcels = [{"parcelid": 1, "latitude": 1.0, "longitude": 2.0}]
    input_dir = write_tables(tmp_path, parcels=parcels, parcel_sales=[])
    assert collect_sorted_rows(stored_model.stored_model_job(spark, input_dir)) == [
        (1, True, *[None] * 7)
    ]
