"""Test that training and scoring avoid unnecessary work without changing their results."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from foldwright.functions.hashing import in_random_sample
from foldwright.models import boosting, histogram_trees
from foldwright.models.binary_boosting import BinaryBoosting
from foldwright.models.binned_rows import BinnedRows, Split
from foldwright.models.boosting import MISSING, Boosting
from foldwright.models.bundle import ModelBundle
from foldwright.models.objectives import SquaredError
from foldwright.models.trees import TreeGrower
from foldwright.operators.columns import numeric_columns
from foldwright.operators.encoding import LabelCodes
from foldwright.operators.joins import HOT_KEY_ROWS_SETTING, with_membership_flag
from foldwright.operators.vectors import as_category, with_vector
from foldwright.plans.baskets.features import candidate_features, wide_features
from foldwright.plans.baskets.history import join_orders
from foldwright.plans.baskets.reorder_model import CANDIDATE_KEY
from foldwright.runtime.sizing import TASK_BYTES_SETTING
from tests.support import collect_sorted_rows
from tests.test_boosting_costs import record_calls

LEARNER = Boosting(
    SquaredError(), rounds=3, rate=0.3, depth=3, row_share=0.8, leaf_rows=5
)
CLASSIFIER = BinaryBoosting(rounds=2, rate=0.1, depth=3, row_share=0.76, leaf_rows=5)
NUMERIC_COLUMNS = ("size", "rare", "gappy")


@pytest.fixture(scope="module")
def table(spark):
    df = spark.range(0, 900, 1, 1).selectExpr(
        "id",
        "rand(1) AS size",
        "if(id % 10 = 0, rand(2), 0) AS rare",
        "array(NULL, double('nan'), double('inf'), 0, 1)[int(id % 5)] AS gappy",
        "size + 3 * rare + id % 7 % 2 + int(id % 5 < 3) AS amount",
    )
    return df.select("*", as_category(expr("double(id % 7)"), "colour", 7)).checkpoint()


@pytest.fixture
def shuffled_joins(configure):
    configure(
        {"spark.sql.autoBroadcastJoinThreshold": "-1", TASK_BYTES_SETTING: "2000"}
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_level_and_round_functions_are_pickled_once_per_fit(table, monkeypatch):
    pickled_names = []

    class PickleSpy:
        """Wrapper that records each time it is pickled and unpickles as the wrapped function."""

        def __init__(self, function):
            self.function = function

        def __reduce__(self):
            pickled_names.append(self.function.__name__)
            return list.pop, ([self.function],)

    for module, name in [
        (histogram_trees, "_histograms"),
        (boosting, "in_numbered_share"),
    ]:
        monkeypatch.setattr(module, name, PickleSpy(getattr(module, name)))
    monkeypatch.setattr(boosting, "MIN_TASK_ROWS", 450)
    assert (
        LEARNER.fit(with_vector(table, NUMERIC_COLUMNS), ["id"], "amount").rounds == 3
    )
    assert sorted(pickled_names) == ["_histograms", "in_numbered_share"]


def test_plain_arrays_and_ml_vectors_produce_same_model(table, tmp_path):
    vectors_df, arrays_df = (
        with_vector(table, NUMERIC_COLUMNS, ["colour"], missing=MISSING, plain=plain)
        for plain in (False, True)
    )
    model = LEARNER.fit(arrays_df, ["id"], "amount", progress=str(tmp_path))
    assert model == LEARNER.fit(vectors_df, ["id"], "amount")
    assert list in map(type, model.trees[0].tests)


def test_bundle_predicts_without_vector_assembly_udf(table):
    vectors_df = with_vector(table, NUMERIC_COLUMNS, missing=MISSING)
    model = LEARNER.fit(vectors_df, ["id"], "amount")
    scored_df = ModelBundle(model, NUMERIC_COLUMNS, {}, LabelCodes((), table)).predict(
        table
    )
    assert "UDF(struct(" not in get_executed_plan(scored_df)
    columns = "id", "prediction"
    assert collect_sorted_rows(scored_df.select(*columns)) == collect_sorted_rows(
        model.predict(vectors_df).select(*columns)
    )


def test_tree_level_uses_fewer_task_waves_than_binning(spark, table, monkeypatch):
    num_cores = spark.sparkContext.defaultParallelism
    vectors_df = with_vector(table, NUMERIC_COLUMNS)
    baseline_model = LEARNER.fit(vectors_df, ["id"], "amount")
    monkeypatch.setattr(boosting, "MIN_TASK_ROWS", 1)
    monkeypatch.setattr(boosting, "MAX_TASK_ROWS", 500 // num_cores)
    grow_calls = record_calls(monkeypatch, TreeGrower, "grow")
    assert LEARNER.fit(vectors_df, ["id"], "amount").trees == baseline_model.trees
    assert [blocks.getNumPartitions() for _, blocks, _ in grow_calls] == [num_cores] * 3


@pytest.mark.parametrize(
    ("size", "count"), [(7, 31), (256, 127), (256, 128), (300, 200)]
)
def test_assigns_rows_to_nodes_for_any_bin_and_split_count(size, count):
    rng = np.random.default_rng(0)
    bin_codes = rng.integers(0, size, (2, 5000)).astype(np.min_scalar_type(size - 1))
    splits, expected_nodes = [], np.zeros(5000, int)
    for node in range(count):
        split_rule = rng.random(size) < 0.5 if node % 2 else int(rng.integers(size))
        splits.append(Split(node, node % 2, split_rule))
        goes_left = split_rule[bin_codes[1]] if node % 2 else bin_codes[0] <= split_rule
        expected_nodes = np.where(
            expected_nodes == node, 2 * node + 2 - goes_left, expected_nodes
        )
    block = BinnedRows.of(bin_codes, np.array([0, size, 2 * size]))
    leaves = np.unique(expected_nodes)
    assert block.nodes(splits).tolist() == expected_nodes.tolist()
    counts, _ = block.histograms(splits, leaves.tolist(), True, np.ones((1, 5000)))
    for actual_counts, leaf in zip(counts, leaves, strict=True):
        expected_counts = [
            np.bincount(column[expected_nodes == leaf], minlength=size)
            for column in bin_codes
        ]
        assert actual_counts.tolist() == np.concatenate(expected_counts).tolist()


def test_membership_flag_avoids_sort(spark, shuffled_joins):
    df = spark.range(1000).selectExpr("nullif(id, 0) AS key")
    members_df = spark.range(1000).selectExpr("nullif(id - id % 3, 0) AS key")
    flagged_df = with_membership_flag(df, members_df, ["key"], "member")
    assert "Sort" not in get_executed_plan(flagged_df)
    expected = [(None, 0), *[(key, int(key % 3 == 0)) for key in range(1, 1000)]]
    assert flagged_df.orderBy("key").collect() == expected


@pytest.mark.parametrize("hot_rows", [100, 100_000])
def test_join_orders_adds_user_ids_without_sort(
    spark, configure, shuffled_joins, hot_rows
):
    configure({HOT_KEY_ROWS_SETTING: str(hot_rows)})
    order_lines_df = spark.range(1000).selectExpr(
        "id", "if(id < 500, 0, id % 60) AS order_id"
    )
    orders_df = spark.range(50).selectExpr("id AS order_id", "id % 7 AS user_id")
    joined_df = join_orders(order_lines_df, orders_df)
    assert "Sort" not in get_executed_plan(joined_df)
    expected = [
        (line_id, order_id, order_id % 7)
        for line_id, order_id in order_lines_df.collect()
        if order_id < 50
    ]
    assert sorted(joined_df.collect()) == expected


@pytest.fixture(scope="module")
def wide_scores(spark, tiny):
    """Fit on the sampled (``drawn``) rows and score the full wide table using Spark ML vectors."""
    features_df = wide_features(spark, tiny).checkpoint()
    feature_columns = numeric_columns(
        features_df, exclude=[*CANDIDATE_KEY, "user_id", "reordered"]
    )
    in_train_sample = in_random_sample(CANDIDATE_KEY, 0.1, CLASSIFIER.seed) & expr(
        "eval_set = 'train'"
    )
    vectors_df = with_vector(features_df, feature_columns, missing=MISSING).withColumn(
        "drawn", in_train_sample
    )
    return CLASSIFIER.fit(
        vectors_df.filter("drawn"), CANDIDATE_KEY, "reordered"
    ).predict(vectors_df)
