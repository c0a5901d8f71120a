"""End-to-end job tests covering invariants, output files, reports and model quality.

One job in each family runs with its default learner. The others train fewer trees, which keeps the
suite fast and only makes the quality thresholds harder to meet.
"""

import json
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.csv
import pytest

from foldwright import cli
from foldwright.plans.baskets.duckdb_sql import CANDIDATE_FEATURES, WIDE_FEATURES
from foldwright.sources.schemas import MONTH_COLUMNS, PARCEL_ATTRIBUTES
from tests.support import (
    add_file,
    read_csv_folder,
    read_input,
    get_run_folder,
    run_sql,
)

MONTHS = list(MONTH_COLUMNS)


@pytest.fixture(scope="module")
def raw_files(small, tmp_path_factory) -> str:
    """Write the sample tables in the raw CSV and JSON formats that the jobs also accept."""
    folder = tmp_path_factory.mktemp("raw")
    unsplit_tables = (
        "basket_orders",
        "basket_products",
        "listing_images",
        "parcels",
        "parcel_sales",
    )
    tables = {name: read_input(small, name) for name in unsplit_tables}
    lines = read_input(small, "basket_lines")
    pairs = read_input(small, "question_pairs")
    for name in ("prior", "train"):
        tables[f"basket_lines_{name}"] = lines.filter(
            pc.field("line_set") == name
        ).drop("line_set")
    is_unlabelled = pc.field("is_duplicate").is_null()
    tables["question_pairs_train"] = pairs.filter(~is_unlabelled)
    tables["question_pairs_test"] = pairs.filter(is_unlabelled).select([0, 3, 4])
    for name, table in tables.items():
        pyarrow.csv.write_csv(table, folder / f"{name}.csv")

    listings = read_input(small, "listings")
    is_test = pc.field("interest_level").is_null()
    for split, table in (
        ("train", listings.filter(~is_test)),
        ("test", listings.filter(is_test)),
    ):
        document = {
            name: dict(enumerate(values)) for name, values in table.to_pydict().items()
        }
        (folder / f"listings_{split}.json").write_text(
            json.dumps(document, default=str)
        )
    add_file(folder, "word_vectors", read_input(small, "word_vectors"))
    return str(folder)


def assert_valid_product_lists(
    product_lists: pd.DataFrame, location: str, output: Path
) -> None:
    orders = read_input(location, "basket_orders").to_pandas()
    assert sorted(product_lists.order_id) == sorted(
        orders.order_id[orders.eval_set == "test"]
    )
    assert (product_lists.products != "None").mean() > 0.5
    predicted = {
        (row.order_id, int(product))
        for row in product_lists.itertuples()
        for product in row.products.split(" ")
        if product != "None"
    }
    candidates = (
        run_sql(location, CANDIDATE_FEATURES).to_pandas().query("eval_set == 'test'")
    )
    order_ratio = candidates.set_index(["order_id", "product_id"]).up_orders_ratio
    assert predicted <= set(order_ratio.index)
    assert (
        order_ratio[order_ratio.index.isin(predicted)].mean()
        > order_ratio[~order_ratio.index.isin(predicted)].mean()
    )
    written = read_csv_folder(
        get_run_folder(output) / "products.csv", dtype=str, na_filter=False
    )
    assert dict(written.to_numpy()) == dict(
        zip(product_lists.order_id.astype(str), product_lists.products)
    )


def assert_ascending_or_none(product_lists: pd.DataFrame) -> None:
    assert list(product_lists.columns) == ["order_id", "products"]
    for products in product_lists.products[product_lists.products != "None"]:
        assert products == " ".join(
            map(str, sorted(set(map(int, products.split(" ")))))
        )


def compute_least_squares_forecast(location: str) -> pd.DataFrame:
    """Return six monthly predictions per parcel from a NumPy least-squares fit."""
    parcels = read_input(location, "parcels").to_pandas().set_index("parcelid")
    attributes = (
        parcels[list(PARCEL_ATTRIBUTES)].replace([np.inf, -np.inf], np.nan).sort_index()
    )
    sales = read_input(location, "parcel_sales").to_pandas().dropna(subset="logerror")

    def build_features(parcel_ids, dates) -> np.ndarray:
        dates = pd.DatetimeIndex(dates)
        features = np.column_stack(
            [attributes.reindex(parcel_ids), dates.year, dates.month, dates.quarter]
        )
        return np.nan_to_num(features, nan=-1)

    train_features = build_features(sales.parcelid, sales.transactiondate)
    mean = train_features.mean(axis=0)
    std = train_features.std(axis=0)
    weights = np.linalg.lstsq((train_features - mean) / std, sales.logerror)[0] / std
    predictions = {
        month: (
            build_features(attributes.index, [f"{month[1:]}01"] * len(parcels)) - mean
        )
        @ weights
        for month in MONTHS
    }
    return pd.DataFrame(predictions, attributes.index) + sales.logerror.mean()


def assert_beats_median_baseline(
    location: str, predictions_by_parcel: pd.Series
) -> None:
    sales = (
        read_input(location, "parcel_sales")
        .to_pandas()
        .query("-0.21 < logerror < 0.27")
    )
    mae = (sales.logerror - sales.parcelid.map(predictions_by_parcel)).abs().mean()
    assert mae < (sales.logerror - sales.logerror.median()).abs().mean()


def test_ensemble_output_in_input_folder_is_not_read_as_a_model(spark, tmp_path):
    header = "ParcelId,201610,201611,201612,201710,201711,201712\n"
    (tmp_path / "one.csv").write_text(header + "5,1,1,1,1,1,1\n6,2,2,2,2,2,2\n")
    (tmp_path / "two.csv").write_text(header + "6,4,4,4,4,4,\n5,0,0,0,0,0,0\n")
    for _ in range(2):
        cli.main(["parcel-ensemble", str(tmp_path), str(tmp_path)])
    blends = [
        read_csv_folder(folder) for folder in tmp_path.glob("out/*/predictions.csv")
    ]
    expected = [[5, *[0.5] * 6], [6, *[3] * 5, 2]]
    assert [sorted(blend.to_numpy().tolist()) for blend in blends] == [expected] * 2

    cli.main(
        [
            "parcel-agreement",
            str(tmp_path),
            f"{tmp_path}/report",
            "--set",
            "column=m201712",
        ]
    )
    matrix = read_csv_folder(get_run_folder(tmp_path / "report") / "result.csv")
    assert sorted(matrix.n) == [1, 1, 1, 2]
