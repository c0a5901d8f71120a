"""Tests for each query family on small inputs with hand-computed expected results."""

import pytest

from foldwright.plans.baskets import features, lists, statistics, upkeep
from foldwright.plans.baskets.duckdb_sql import CANDIDATE_FEATURES, MERGED_HISTORY
from foldwright.plans.questions import scores as question_scores
from tests.support import (
    add_file,
    create_arrow_table,
    assert_matches_sql,
    get_physical_plan,
    read_csv_folder,
    collect_sorted_rows,
    write_files,
    write_tables,
)

ORDERS = [
    (10, 1, "prior", 1, 0, 23, None),
    (11, 1, "prior", 2, 1, 8, 4.0),
    (12, 1, "train", 3, 2, 1, 8.0),
    (20, 2, "train", 1, 0, 9, None),
]
LINES = [
    (10, 5, 1, 0, "prior"),
    (10, 6, 2, 0, "prior"),
    (11, 5, 3, 1, "prior"),
    (12, 5, 1, 1, "train"),
    (12, 7, 2, 0, "train"),
]


@pytest.fixture
def shop(tmp_path) -> str:
    products = [(5, "tea", 3, 1)]
    return write_tables(
        tmp_path, basket_orders=ORDERS, basket_lines=LINES, basket_products=products
    )


def test_candidate_features(spark, shop):
    user_features = (3, 3, 2, 6.0, 1.0, 1, 8.0, 8 / 6)
    assert collect_sorted_rows(features.candidate_features(spark, shop)) == [
        (
            12,
            5,
            "train",
            1,
            *user_features,
            3,
            1,
            2,
            1,
            0.5,
            2,
            2 / 3,
            2.0,
            2 / 3,
            1,
            7,
        ),
        (
            12,
            6,
            "train",
            0,
            *user_features,
            None,
            None,
            1,
            0,
            0.0,
            1,
            1 / 3,
            2.0,
            1 / 3,
            2,
            2,
        ),
    ]


def test_skewed_orders_avoid_collect_aggregates_and_windows(
    spark, shop, tmp_path, as_on_a_cluster
):
    skewed_lines = [(11, product_id, 1, 0, "prior") for product_id in range(40_000)]
    skewed_lines += [
        (12, product_id, 1, 1, "train") for product_id in range(20_000, 60_000)
    ]
    add_file(tmp_path, "basket_lines", create_arrow_table("basket_lines", skewed_lines))
    candidates_df = features.candidate_features(spark, shop)
    assert_matches_sql(candidates_df, shop, CANDIDATE_FEATURES)
    assert not any(
        operator in get_physical_plan(candidates_df)
        for operator in ("collect_", "Window")
    )


def test_purchase_sequence(spark, shop):
    purchases = collect_sorted_rows(statistics.purchase_sequence(spark, shop))
    assert purchases == [(1, 5, 1, 10, 1), (1, 5, 2, 11, 2), (1, 6, 1, 10, 1)]


def test_history_merge_processes_each_file_exactly_once(
    spark, shop, tmp_path, monkeypatch
):
    output_dir = str(tmp_path / "output")
    assert collect_sorted_rows(upkeep.history_merge(spark, shop, output_dir)) == [
        (1, 5, 3, 5, 3, 12, "updated"),
        (1, 6, 1, 2, 1, 10, "kept"),
        (1, 7, 1, 2, 3, 12, "inserted"),
    ]
    late_lines = [
        (20, 9, 1, 0, "train"),
        (11, 6, 4, 1, "prior"),
        (10, 7, 1, 0, "prior"),
        LINES[0],
    ]
    add_file(tmp_path, "basket_lines", create_arrow_table("basket_lines", late_lines))

    def fail_on_train_batch(
        table, lines, orders, batch, original_merge=upkeep.merge_lines
    ):
        if batch.endswith("train"):
            raise InterruptedError
        original_merge(table, lines, orders, batch)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(upkeep, "merge_lines", fail_on_train_batch)
        upkeep.history_merge(spark, shop, output_dir)
    assert_matches_sql(
        upkeep.history_merge(spark, shop, output_dir), shop, MERGED_HISTORY
    )
    paths_before_rerun = set(tmp_path.rglob("*"))
    assert_matches_sql(
        upkeep.history_merge(spark, shop, output_dir), shop, MERGED_HISTORY
    )
    assert set(tmp_path.rglob("*")) == paths_before_rerun


def test_basket_ensemble_uses_provided_none_probabilities(spark, tmp_path):
    header = "order_id,product_id,prediction\n"
    files = {
        "a.csv": header + "1,7,0.1\n1,7,0.4\n1,8,0.2\n2,7,0.3\n2,8,0.2\n3,7,\n",
        "b.v2.csv": header + "1,7,0.2\n1,8,\n4,7,0.01\n",
        "none.csv": "order_id,none_chance\n1,0.4\n4,0.25\n9,0.5\n",
    }
    data_dir = write_files(tmp_path, files)
    for _ in range(2):
        ensemble_df = lists.ensemble_job(
            spark, data_dir, data_dir, none_chances=f"{data_dir}/none.csv"
        )
    assert collect_sorted_rows(ensemble_df) == [
        (1, 0.4, "None 7", 1, True, pytest.approx(0.456667, abs=1e-6)),
        (2, None, "None 7", 1, True, pytest.approx(0.563333, abs=1e-6)),
        (3, None, "None", 0, True, 1.0),
        (4, 0.25, "None", 0, True, 0.25),
    ]


def test_question_ensemble_handles_dots_in_file_names(spark, tmp_path):
    files = {
        "question_pairs_train.csv": "id,qid1,qid2,q1,q2,label\n1,1,2,a,b,0\n",
        "question_pairs_test.csv": "id,q1,q2\n2,a,b\n3,a,b\n4,a,b\n",
        "0.37_wide.csv": "test_id,is_duplicate\n1,0.9\n2,0.25\n2,0.25\n3,\n",
        "0.38_drop_0.31.csv": "test_id,is_duplicate\n2,0.75\n3,0.125\n8,1\n",
    }
    data_dir = write_files(tmp_path, files)
    for _ in range(2):
        ensemble_df = question_scores.ensemble_job(spark, data_dir, data_dir)
    assert collect_sorted_rows(ensemble_df) == [
        (2, 2, 0.5),
        (3, 1, 0.125),
        (4, 0, None),
    ]
    csv_output = read_csv_folder(next(tmp_path.glob("out/*/duplicates.csv")))
    assert list(csv_output) == ["test_id", "is_duplicate"]
