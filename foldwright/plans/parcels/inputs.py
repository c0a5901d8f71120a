"""Readers for parcels, sales and per-model monthly predictions."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from foldwright.operators.columns import narrow_doubles
from foldwright.runtime.workspace import durable_path
from foldwright.sources.csv_files import read_csv_by_name
from foldwright.sources.model_folder import read_model_scores
from foldwright.sources.schemas import MONTH_COLUMNS, SCHEMAS
from foldwright.sources.stored import compute_files_fingerprint, get_or_create_table
from foldwright.sources.tables import has_table, is_multiline, read_table

# Column headers used in prediction files: ParcelId, 201610, 201611 and so on.
HEADER_ALIASES = {
    "parcelid": "ParcelId",
    **{name: name.removeprefix("m") for name in MONTH_COLUMNS},
}


def _read_csv_cached(
    spark: SparkSession,
    path: str,
    table: str,
    cache_path: str,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return the cached copy of a CSV input, parsing it only if its files are new or changed."""
    multiline = is_multiline(spark, table)

    def parse() -> DataFrame:
        df = read_csv_by_name(spark, path, SCHEMAS[table], multiline=multiline)
        return df if transform is None else transform(df)

    fingerprint = compute_files_fingerprint(
        spark, [path], SCHEMAS[table].simpleString(), multiline
    )
    return get_or_create_table(spark, cache_path, fingerprint, parse)


def load_narrow_parcels(spark: SparkSession, path: str, cache_dir: str) -> DataFrame:
    """Load parcels from CSV with doubles downcast to floats, caching them in ``cache_dir``."""
    cache_path = f"{cache_dir}/narrow_parcels"
    return _read_csv_cached(spark, path, "parcels", cache_path, narrow_doubles)


def _read_input(
    spark: SparkSession, location: str, table: str, cache_dir: str | None
) -> DataFrame:
    if has_table(spark, location, table):
        return read_table(spark, location, table)
    cache_dir = cache_dir or durable_path(spark, "parsed")
    return _read_csv_cached(
        spark, f"{location}/{table}.csv", table, f"{cache_dir}/{table}"
    )


def read_parcels(
    spark: SparkSession, location: str, cache_dir: str | None = None
) -> DataFrame:
    """Read all parcels. CSV input is parsed once and cached in ``cache_dir``."""
    return _read_input(spark, location, "parcels", cache_dir)


def read_sales(
    spark: SparkSession, location: str, cache_dir: str | None = None
) -> DataFrame:
    """Read all sales. CSV input is parsed once and cached in ``cache_dir``."""
    return _read_input(spark, location, "parcel_sales", cache_dir)


def read_scores(spark: SparkSession, location: str) -> DataFrame:
    """Read each model's monthly parcel predictions from the table or a directory of score files."""
    input_tables = ("parcels", "parcel_sales")
    return read_model_scores(
        spark, location, "parcel_scores", HEADER_ALIASES, skip=input_tables
    )
