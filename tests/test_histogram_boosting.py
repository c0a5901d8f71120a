"""Tests for histogram-based boosting: Spark jobs per round and exactness of the fitted trees."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql.functions import col, expr, lit, xxhash64

from foldwright.functions.hashing import (
    in_numbered_share,
    in_random_sample,
    shuffle_key,
)
from foldwright.models import boosting, histogram_trees
from foldwright.models.binary_boosting import BinaryBoosting, BinaryTrees
from foldwright.models.boosting import Boosting, repartition_by_key
from foldwright.models.objectives import Softmax, SquaredError
from foldwright.operators.vectors import as_category, with_vector

LEARNER = Boosting(SquaredError(), rounds=2, rate=0.3, depth=3, row_share=0.8)


@pytest.fixture(scope="module")
def rows(spark):
    """Training data with one continuous, one sparse and one categorical feature."""
    df = spark.range(0, 1500, 1, 1).selectExpr(
        "id",
        "rand(11) AS size",
        "if(rand(12) < 0.1, rand(13) - 0.3, 0) AS rare",
        "double(id % 7) AS colour",
        "size + 3 * rare + colour % 2 + rand(14) AS amount",
        "double(amount > 1.5) AS flag",
        "flag + double(amount > 2) AS kind",
    )
    indexed_df = df.select("*", as_category(col("colour"), "colour_index", 7))
    return with_vector(indexed_df, ["size", "rare"], ["colour_index"]).checkpoint()


@pytest.mark.parametrize(
    ("learner", "label"),
    [
        (LEARNER, "amount"),
        (replace(LEARNER, objective=Softmax(3)), "kind"),
        (BinaryBoosting(rounds=2, rate=0.1, depth=3), "flag"),
    ],
)
def test_small_input_runs_one_spark_job_per_round(spark, rows, learner, label):
    sc, job_counts = spark.sparkContext, []
    for rounds in (1, 4):
        sc.setJobGroup(f"{label}{rounds}", "boosting")
        replace(learner, rounds=rounds).fit(rows, ["id"], label)
        sc.setLocalProperty("spark.jobGroup.id", None)
        job_counts.append(len(sc.statusTracker().getJobIdsForGroup(f"{label}{rounds}")))
    assert job_counts[1] - job_counts[0] == 3


def test_multi_task_training_matches_single_task(rows, monkeypatch):
    learner = replace(LEARNER, objective=Softmax(3))
    single_task = learner.fit(rows, ["id"], "kind", expr("id % 4 = 0"))
    monkeypatch.setattr(boosting, "MIN_TASK_ROWS", 300)
    for max_collected_tasks in (100, 2):
        monkeypatch.setattr(histogram_trees, "MAX_COLLECTED_TASKS", max_collected_tasks)
        multi_task = learner.fit(rows, ["id"], "kind", expr("id % 4 = 0"))
        assert (multi_task.trees, multi_task.sampled) == (
            single_task.trees,
            single_task.sampled,
        )
        np.testing.assert_allclose(multi_task.curve, single_task.curve, rtol=1e-12)


def test_single_tree_matches_spark_ml_decision_tree(rows):
    model = replace(LEARNER, rounds=1, rate=1.0, row_share=1.0, depth=5).fit(
        rows, ["id"], "amount"
    )
    estimator = DecisionTreeRegressor(
        featuresCol="vector", labelCol="amount", minInstancesPerNode=20
    )
    scored_df = estimator.fit(rows).transform(model.predict(rows, "ours"))
    assert scored_df.filter("abs(ours - prediction) > 1e-9").isEmpty()


def test_fitted_and_loaded_binary_trees_match_spark_ml_gbt(rows, tmp_path):
    learner = BinaryBoosting(rounds=4, rate=0.1, depth=3, row_share=0.76)
    params = {
        "maxIter": 4,
        "maxDepth": 3,
        "subsamplingRate": 0.76,
        "minInstancesPerNode": 50,
    }
    estimator = GBTClassifier(featuresCol="vector", labelCol="flag", seed=0, **params)
    gbt_model = estimator.fit(
        repartition_by_key(rows.withColumn("_key", xxhash64("id")), 1)
    )
    gbt_model.save(str(tmp_path / "trees"))
    scored_df = learner.fit(rows, ["id"], "flag").predict(
        gbt_model.transform(rows), "fitted"
    )
    scored_df = BinaryTrees.load(str(tmp_path)).predict(scored_df, "loaded")
    probabilities = scored_df.select(
        vector_to_array("probability")[1], "fitted", "loaded"
    ).collect()
    assert np.ptp(probabilities, axis=1).max() < 1e-9


def test_in_task_sampling_matches_column_expression(spark):
    sample_ids = (0, 37, 999, 1000, 123_456)
    mask_columns = [
        in_random_sample(["id", lit(str(sample_id))], 0.7, 5)
        for sample_id in sample_ids
    ]
    keys, *masks = (
        spark.range(500).select(shuffle_key(["id"], 5), *mask_columns).toArrow()
    )
    for sample_id, expected in zip(sample_ids, masks):
        assert (
            in_numbered_share(keys.to_numpy(), sample_id, 0.7).tolist()
            == expected.to_pylist()
        )


def test_fit_rejects_null_labels(rows):
    with pytest.raises(ValueError, match="amount must be a finite number"):
        LEARNER.fit(
            rows.withColumn("amount", expr("nullif(flag, 1)")), ["id"], "amount"
        )
