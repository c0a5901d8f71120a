"""Tests that streams match batch results regardless of arrival order, batching and restarts."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from foldwright.plans.questions.duckdb_sql import PAIR_FEATURES
from foldwright.streaming import baskets, duckdb_sql, listings, questions
from foldwright.streaming.runner import Schedule
from tests.support import (
    add_file,
    create_arrow_table,
    assert_matches_sql,
    read_input,
    run_sql,
)

ONE_FILE_PER_BATCH = Schedule(files_per_batch=1)


def shuffle_and_split(table: pa.Table, num_splits: int) -> list[pa.Table]:
    permutation = np.random.default_rng(0).permutation(len(table))
    return [table.take(indices) for indices in np.array_split(permutation, num_splits)]


def delete_last_commit(output_dir: Path) -> None:
    """Delete the latest commit to simulate a crash between writing a batch and committing it."""
    (commits_dir,) = output_dir.glob("*/progress/commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink()


def run_with_restart(
    spark, stream, tmp_path: Path, table_name: str, input_rows: pa.Table
):
    input_dir = tmp_path / "input"
    output_dir = tmp_path / "output"
    first_batch, second_batch, late_batch = shuffle_and_split(input_rows, 3)
    add_file(input_dir, table_name, first_batch)
    add_file(input_dir, table_name, second_batch)
    stream(spark, str(input_dir), str(output_dir), schedule=ONE_FILE_PER_BATCH)
    delete_last_commit(output_dir)
    add_file(input_dir, table_name, late_batch)
    return stream(spark, str(input_dir), str(output_dir), schedule=ONE_FILE_PER_BATCH)


@pytest.mark.parametrize(
    ("stream", "table", "sql"),
    [
        (baskets.product_stats, "basket_lines", duckdb_sql.PRODUCT_POPULARITY),
        (baskets.user_product_history, "basket_lines", duckdb_sql.USER_PRODUCT_HISTORY),
        (
            listings.manager_weekly_interest,
            "listings",
            duckdb_sql.MANAGER_WEEKLY_INTEREST,
        ),
        (listings.blend_scores, "listing_scores", duckdb_sql.MEAN_LISTING_SCORES),
    ],
    ids=["products", "user_products", "manager_weeks", "blend"],
)
def test_streaming_upserts_match_batch_results(
    spark, odd, tmp_path, stream, table, sql
):
    for static_table in ("basket_orders", "basket_products"):
        add_file(tmp_path / "input", static_table, read_input(odd, static_table))
    result_df = run_with_restart(spark, stream, tmp_path, table, read_input(odd, table))
    assert_matches_sql(result_df, odd, sql)


def test_single_file_table_can_be_streamed(spark, tiny):
    assert_matches_sql(
        listings.blend_scores(spark, tiny), tiny, duckdb_sql.MEAN_LISTING_SCORES
    )


def test_streamed_listings_are_encoded_exactly_once(
    spark, odd, tmp_path, as_on_a_cluster
):
    rows = read_input(odd, "listings")
    is_test = pc.field("interest_level").is_null()
    add_file(tmp_path / "input", "listings", rows.filter(~is_test))
    stream = listings.encode_listings
    result_df = run_with_restart(
        spark, stream, tmp_path, "listings", rows.filter(is_test)
    )
    assert_matches_sql(result_df, odd, duckdb_sql.ENCODED_LISTINGS)


def test_word_overlap_increases_score_even_for_unseen_words(spark, small, tmp_path):
    unseen_texts = ["qqzx wwzx eezx rrzx", "ttzx yyzx uuzx iizx"]
    extra_pairs = [
        (-1, None, None, unseen_texts[0], unseen_texts[0], None),
        (-2, None, None, *unseen_texts, None),
    ]
    add_file(
        tmp_path, "question_pairs", create_arrow_table("question_pairs", extra_pairs)
    )
    for table_name in ("question_pairs", "word_vectors"):
        add_file(tmp_path, table_name, read_input(small, table_name))
    scores = (
        questions.score_pairs(spark, str(tmp_path))
        .toPandas()
        .set_index("pair_id")
        .probability
    )
    assert scores[-1] > 2 * scores[-2]
    overlap_ratio = (
        run_sql(small, PAIR_FEATURES).to_pandas().set_index("pair_id").shared_share
    )
    has_high_overlap = overlap_ratio.reindex(scores.index) > 0.5
    assert scores[has_high_overlap].mean() > scores[~has_high_overlap].mean()
