"""Tests for training the interest model once and using the saved model in batch and streaming."""

import json
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from foldwright import cli
from foldwright.models.trees import TreeGrower
from foldwright.plans.listings import stored_model
from foldwright.plans.listings.inputs import CLASSES, read_images, read_listings
from foldwright.plans.listings.interest_model import InterestModel, build_base_features
from foldwright.runtime.workspace import shared_root
from foldwright.streaming.listings import score_listings
from tests.support import (
    add_file,
    read_csv_folder,
    read_input,
    read_report,
    collect_sorted_rows,
    get_run_folder,
    write_tables,
)

LEARNER = replace(
    stored_model.SERVING_MODEL, rounds=10, rate=0.3, depth=4, leaf_rows=20
)
SECONDS_PER_DAY = 86_400


def write_listing_inputs(folder: Path, location: str, listings: pa.Table) -> str:
    """Write ``listings`` and the image timestamps from ``location`` to ``folder``; return its path."""
    add_file(folder, "listings", listings)
    add_file(folder, "listing_images", read_input(location, "listing_images"))
    return str(folder)


@pytest.fixture(scope="module")
def hidden(small, tmp_path_factory) -> str:
    """The sample listings, with every fourth label held out."""
    listings = read_input(small, "listings")
    labels = pc.if_else(
        listings["listing_id"].to_numpy() % 4 > 0, listings["interest_level"], None
    )
    listings = listings.drop("interest_level").append_column("interest_level", labels)
    return write_listing_inputs(tmp_path_factory.mktemp("hidden"), small, listings)


@pytest.fixture(scope="module")
def trained(spark, hidden, tmp_path_factory):
    output = tmp_path_factory.mktemp("trained")
    scored_df = stored_model.stored_model_job(
        spark, hidden, str(output), learner=LEARNER
    )
    return scored_df.toPandas().set_index("listing_id").sort_index(), str(
        output / "model"
    )


@pytest.fixture(scope="module")
def unlabelled(hidden) -> pa.Table:
    listings = read_input(hidden, "listings")
    return listings.filter(pc.field("interest_level").is_null()).sort_by("listing_id")


def test_holdout_log_loss_beats_class_prior_baseline(small, unlabelled, trained):
    scored = trained[0]
    listings = read_input(small, "listings").to_pandas()
    assert scored.index.tolist() == unlabelled["listing_id"].to_pylist()
    np.testing.assert_allclose(scored[list(CLASSES)].sum(axis=1), 1)

    labels = listings.set_index("listing_id").interest_level[scored.index].dropna()
    log_loss = -np.mean(
        [np.log(scored.at[listing_id, label]) for listing_id, label in labels.items()]
    )
    assert log_loss < -np.log(labels.map(labels.value_counts(normalize=True))).mean()


def test_manager_target_encoding_uses_all_labels_for_new_listings(
    spark, hidden, trained
):
    encoders = InterestModel.load(spark, trained[1]).encoders
    listings_df = read_listings(spark, hidden)
    encoded = encoders.with_manager_shares(
        listings_df.select("manager_id"), listings_df
    ).toPandas()
    labelled = (
        read_input(hidden, "listings").to_pandas().dropna(subset="interest_level")
    )
    for class_name in CLASSES:
        class_rates = (
            (labelled.interest_level == class_name).groupby(labelled.manager_id).mean()
        )
        np.testing.assert_allclose(
            encoded[f"manager_{class_name}"], encoded.manager_id.map(class_rates)
        )


def test_out_of_range_and_unseen_values_have_defined_features(spark, trained, tmp_path):
    model = InterestModel.load(spark, trained[1])
    outlier = {
        "listing_id": 1,
        "bedrooms": 99,
        "price": 9e12,
        "latitude": 89,
        "longitude": 179,
    }
    images = [(1, model.encoders.newest_image + 3 * SECONDS_PER_DAY)]
    listings = [outlier | {"manager_id": "new"}, {"listing_id": 2}]
    location = write_tables(tmp_path, listings=listings, listing_images=images)
    inputs = read_listings(spark, location), read_images(spark, location)

    row = (
        model.encoders.with_features(build_base_features(*inputs))
        .where("listing_id = 1")
        .first()
    )
    assert (row.grid, row.longitude_bin, row.price_t_bin, row.img_days_passed) == (
        "ll",
        19,
        6,
        -3,
    )
    assert (row.matched, row.bedrooms_value, row.manager_id_code) == (0, None, None)
    totals_df = model.score(*inputs).selectExpr(
        "manager_listings", "round(low + medium + high, 9)"
    )
    assert collect_sorted_rows(totals_df) == [(0, 1.0)] * 2


def test_json_subset_scores_match_full_batch_scores(
    hidden, unlabelled, trained, tmp_path, monkeypatch
):
    subset = unlabelled.slice(0, 3).drop(["interest_level", "created"]).to_pylist()
    (tmp_path / "listings_test.jsonl").write_text("\n".join(map(json.dumps, subset)))
    add_file(tmp_path, "listing_images", read_input(hidden, "listing_images"))
    monkeypatch.delattr(TreeGrower, "grow")

    cli.main(
        ["listing-score", str(tmp_path), str(tmp_path), "--set", f"model={trained[1]}"]
    )
    written = read_csv_folder(
        get_run_folder(tmp_path) / "interest.csv", float_precision="round_trip"
    )
    assert (
        written.set_index("listing_id")
        .sort_index()
        .equals(trained[0][list(CLASSES)][:3])
    )
    assert read_report(tmp_path)["listings"] == 3


def test_stream_loads_new_model_version_and_cleans_up_temp_tables(
    spark, hidden, unlabelled, trained, tmp_path
):
    model = InterestModel.load(spark, trained[1])
    model_path = str(tmp_path / "model")
    location = write_listing_inputs(tmp_path, hidden, unlabelled.slice(0, 5))
    scratch_dir = Path(shared_root(spark))
    tables_before = set(scratch_dir.glob("*/table-*"))
    model.save(spark, model_path)
    score_listings(spark, location, location, model=model_path)

    replace(model, trees=replace(model.trees, trees=())).save(spark, model_path)
    add_file(tmp_path, "listings", unlabelled.slice(5, 4))
    scored = score_listings(spark, location, location, model=model_path).toPandas()
    scored = scored.set_index("listing_id").sort_index()
    assert scored[:5].equals(trained[0][:5])
    assert (
        scored.model_version[5:].tolist() == [2] * 4 and scored.low[5:].nunique() == 1
    )
    assert set(scratch_dir.glob("*/table-*")) == tables_before


def test_scoring_error_names_missing_column(
    spark, hidden, unlabelled, trained, tmp_path
):
    location = write_listing_inputs(
        tmp_path, hidden, unlabelled.drop(["price", "interest_level"])
    )
    with pytest.raises(ValueError, match="missing columns: price$"):
        stored_model.scoring_job(spark, location, model=trained[1])


def test_stream_without_labels_predicts_uniform_probabilities(spark, tmp_path):
    location = write_tables(tmp_path, listings=[{"listing_id": 1}], listing_images=[])
    assert collect_sorted_rows(score_listings(spark, location)) == [
        pytest.approx((1, 1, 0, *[1 / 3] * 3))
    ]
