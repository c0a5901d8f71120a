"""Readers for listings, image timestamps and per-model class scores."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull, lit

from foldwright.functions.numeric import map_values
from foldwright.operators.columns import union_with_tag
from foldwright.runtime import filesystem
from foldwright.runtime.workspace import materialize
from foldwright.sources.json_files import read_json_columns, read_json_lines
from foldwright.sources.model_folder import read_model_scores
from foldwright.sources.schemas import SCHEMAS, drop_fields
from foldwright.sources.tables import has_table, read_table

CLASSES = ("low", "medium", "high")
LABELS = {"high": 0, "medium": 1, "low": 2}

# Known class priors for the train and test splits.
TRAIN_SHARES = {"low": 0.694683, "medium": 0.227529, "high": 0.077788}
TEST_SHARES = {"low": 0.69195995, "medium": 0.23108864, "high": 0.07695141}

_FIELDS = {
    "train": SCHEMAS["listings"],
    "test": drop_fields(SCHEMAS["listings"], "interest_level"),
}


def is_in_split(split: str) -> Column:
    """Return a predicate for the ``train`` (non-null interest level) or ``test`` split."""
    if split not in _FIELDS:
        raise ValueError(f"the side is 'train' or 'test', not {split!r}")
    return isnotnull("interest_level") if split == "train" else isnull("interest_level")


def label() -> Column:
    """Encode the interest level as a numeric label, or null for test listings."""
    return map_values("interest_level", LABELS)


def load_listings(
    spark: SparkSession, paths: Mapping[str, str], *, in_pieces: bool = False
) -> DataFrame:
    """Read and union the ``train`` and ``test`` JSON inputs, adding a ``source`` column.

    Paths ending in ``.jsonl`` are read as JSON Lines and all others as column-oriented JSON.
    Column-oriented documents are read in chunks if ``in_pieces`` is set or any of them is large.
    """
    split_dfs = {}
    for split, path in paths.items():
        column_reader = partial(read_json_columns, in_pieces=in_pieces)
        reader = read_json_lines if path.endswith(".jsonl") else column_reader
        split_dfs[split] = reader(spark, path, _FIELDS[split])
    if "test" in split_dfs:
        split_dfs["test"] = split_dfs["test"].withColumn(
            "interest_level", lit(None).cast("string")
        )
    key_column, *other_columns = SCHEMAS["listings"].names
    return union_with_tag(split_dfs, "source").select(
        key_column, "source", *other_columns
    )


def read_listings(
    spark: SparkSession, location: str, split: str | None = None
) -> DataFrame:
    """Read listings from the table, or else from ``listings_train`` and ``listings_test`` JSON.

    If ``split`` is given, only that split is read and the other split's file need not exist.
    """
    if has_table(spark, location, "listings"):
        listings = read_table(spark, location, "listings")
    else:
        splits = list(_FIELDS) if split is None else [split]
        is_jsonl = filesystem.exists(spark, f"{location}/listings_{splits[0]}.jsonl")
        suffix = "jsonl" if is_jsonl else "json"
        paths = {name: f"{location}/listings_{name}.{suffix}" for name in splits}
        # JSON is not a columnar format, so materialize it to avoid reparsing on every pass.
        listings = materialize(load_listings(spark, paths).drop("source"))
    return listings if split is None else listings.filter(is_in_split(split))


def read_images(spark: SparkSession, location: str) -> DataFrame:
    """Read each listing's image timestamps, in epoch seconds."""
    return read_table(spark, location, "listing_images")


def read_scores(spark: SparkSession, location: str) -> DataFrame:
    """Read class scores per model and listing from the table or a directory of per-model files."""
    return read_model_scores(spark, location, "listing_scores")
