"""Tests for the learners on synthetic data with known ground truth, evaluated on held-out rows."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, lit

from foldwright.models.binary_boosting import BinaryBoosting
from foldwright.models.boosted_trees import TrainValidationErrors
from foldwright.models.boosting import MISSING, Boosting, best_round
from foldwright.models.linear import fit_least_squares
from foldwright.models.objectives import Softmax, SquaredError
from foldwright.operators.vectors import with_category_index, with_vector
from tests.support import collect_sorted_rows

LEARNER = Boosting(SquaredError(), rounds=30, rate=0.1, depth=3)
KEY_COLUMNS = ["noise"]


@pytest.fixture(scope="module")
def rows(spark):
    """Synthetic rows where ``kind`` is 2 if ``a`` is missing, 1 if ``a`` > 0.5 and 0 otherwise."""
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(rng.random((900, 3)), columns=["a", "b", "noise"])
    pdf.loc[::5, "a"] = np.nan
    pdf["kind"] = np.where(pdf.a.isna(), 2, pdf.a > 0.5)
    pdf["held_out"] = pdf.index % 3 == 0
    return with_vector(
        spark.createDataFrame(pdf), ["a", "b"], missing=MISSING
    ).checkpoint()


def test_boosting_starts_from_mean_and_applies_learning_rate_to_every_tree(rows):
    labelled_df = rows.withColumn("label", expr("if(kind = 2, 10, 0)"))
    model = replace(LEARNER, rounds=3, depth=1).fit(labelled_df, KEY_COLUMNS, "label")
    prediction = model.predict(rows).where("kind = 2").first().prediction
    assert (model.start, model.rounds) == (2.0, 3)
    assert prediction == pytest.approx(10 - 8 * 0.9**3)
    assert [errors.training for errors in model.curve] == pytest.approx(
        3.2 * 0.9 ** np.arange(4)
    )


def test_early_stopping_triggers_patience_rounds_after_best_round(rows):
    learner = replace(LEARNER, rounds=1000, patience=4, depth=6, leaf_rows=1)
    model = learner.fit(rows, KEY_COLUMNS, "noise", col("held_out"))
    mae_df = model.predict(rows.where("held_out")).agg(
        expr("avg(abs(noise - prediction))")
    )
    validation_errors = [errors.validation for errors in model.curve[1:]]
    assert (
        model.rounds == np.argmin(validation_errors) + 1 == len(validation_errors) - 4
    )
    assert model.validation_error == pytest.approx(mae_df.first()[0])


def test_refit_uses_max_best_round_across_validation_splits(rows):
    learner = replace(LEARNER, patience=2, rate=0.5, depth=6, leaf_rows=1)
    noisy_df = rows.withColumn("label", expr("kind + 3 * noise"))
    splits = [(noisy_df, col("held_out")), (noisy_df, col("b") < 0.3)]
    models, final_model = learner.fit_and_refit(splits, noisy_df, KEY_COLUMNS, "label")
    assert [len(model.curve) - 1 for model in models] == [
        model.rounds + 2 for model in models
    ]
    assert (final_model.rounds, final_model.training_rows) == (
        max(model.rounds for model in models),
        900,
    )


def test_best_round_counts_any_decrease_as_improvement_but_not_ties():
    assert (
        best_round(
            [
                TrainValidationErrors(0, error)
                for error in (0.5, 1, 1.1, 0.9995, 0.9995, 1)
            ]
        )
        == 3
    )


def test_late_rounds_can_split_on_any_of_243_features(spark):
    feature_names = [f"x{index}" for index in range(243)]
    pdf = pd.DataFrame(
        np.random.default_rng(0).integers(0, 2, (400, 243)), columns=feature_names
    )
    pdf["label"] = 1000 * pdf.x0 + 100 * pdf.x1 + 10 * pdf.x150 + pdf.x242
    wide_df = with_vector(spark.createDataFrame(pdf.reset_index()), feature_names)
    wide_df = wide_df.select("index", "label", "vector").checkpoint()
    model = replace(LEARNER, rounds=12, rate=1.0, depth=1).fit(
        wide_df, ["index"], "label"
    )
    assert model.training_error < 0.1


def test_row_subsampling_is_independent_of_partitioning(rows):
    learner = replace(LEARNER, rounds=2, row_share=0.5)
    single_partition, multi_partition, unsampled = (
        collect_sorted_rows(
            variant.fit(df, KEY_COLUMNS, "noise")
            .predict(rows)
            .select("noise", "prediction")
        )
        for variant, df in [
            (learner, rows.coalesce(1)),
            (learner, rows.repartition(5)),
            (replace(learner, row_share=1.0), rows),
        ]
    )
    np.testing.assert_allclose(single_partition, multi_partition, rtol=1e-12)
    assert not np.allclose(single_partition, unsampled)


def test_empty_subsample_falls_back_to_all_rows(rows):
    assert (
        replace(LEARNER, rounds=1, row_share=1e-9)
        .fit(rows.limit(3), KEY_COLUMNS, "kind")
        .rounds
        == 1
    )


def test_binary_trees_distinguish_300_categories(spark):
    df = spark.range(3000).selectExpr(
        "id", "id % 300 AS aisle", "pmod(hash(aisle), 2) AS label"
    )
    indexed_df, num_categories = with_category_index(df, df, "aisle")
    train_df = with_vector(
        indexed_df.withColumn("constant", lit(1)), ["constant"], ["aisle_index"]
    )
    model = BinaryBoosting(rounds=2, rate=0.1, depth=1, bins=num_categories).fit(
        train_df, ["id"], "label"
    )
    assert model.predict(train_df).where("round(prediction) <> label").isEmpty()
    assert model.training_error < 0.15
    assert model.split_counts() == {1: 2}


def test_three_class_probabilities(rows):
    learner = replace(LEARNER, objective=Softmax(3), rounds=5)
    model = learner.fit(rows.where("NOT held_out"), KEY_COLUMNS, "kind")
    scored = (
        model.predict(rows.where("held_out")).select("kind", "prediction").toPandas()
    )
    probabilities = np.stack(scored.prediction)
    assert probabilities.sum(axis=1) == pytest.approx(1)
    assert (probabilities.argmax(axis=1) == scored.kind).mean() > 0.97


def test_empty_training_set_predicts_uniform_probabilities(rows):
    model = replace(LEARNER, objective=Softmax(3)).fit(
        rows.limit(0), KEY_COLUMNS, "kind"
    )
    assert model.predict(rows).first().prediction == pytest.approx([1 / 3] * 3)
    assert model.curve_table(rows.sparkSession, "loss").isEmpty()
    binary_model = BinaryBoosting(rounds=5, rate=0.1, depth=2).fit(
        rows.limit(0), KEY_COLUMNS, "kind"
    )
    assert (binary_model.rounds, binary_model.predict(rows).first().prediction) == (
        0,
        0.5,
    )


@pytest.mark.parametrize("dependent", [False, True])
def test_least_squares_handles_badly_scaled_features(spark, dependent):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        {"huge": rng.normal(6e7, 1e5, 300), "tiny": rng.normal(0, 1e-3, 300)}
    )
    pdf["year"], pdf["constant"] = rng.integers(2016, 2018, 300), 4.0
    pdf["y"] = 1e-6 * pdf.huge + 50 * pdf.tiny + rng.normal(0, 0.1, 300)
    features = pdf[["huge", "tiny", "year"]]
    design_matrix = np.column_stack(
        [np.ones(300), (features - features.mean()) / features.std()]
    )
    expected = design_matrix @ np.linalg.lstsq(design_matrix, pdf.y)[0]
    if dependent:
        pdf["age"] = 2020 - pdf.year

    df = spark.createDataFrame(pdf)
    model = fit_least_squares(df, [name for name in pdf if name != "y"], "y")
    assert "constant" not in model.weights
    np.testing.assert_allclose(
        model.predict(df).toPandas().prediction, expected, 0, 1e-7
    )


def test_least_squares_rejects_non_finite_inputs(rows):
    with pytest.raises(ValueError, match="inputs in: a"):
        fit_least_squares(rows, ["a", "b"], "noise")
