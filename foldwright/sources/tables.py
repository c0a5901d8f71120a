"""Locate and read input tables stored as Parquet or as CSV with a header row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from foldwright.operators.columns import require_columns
from foldwright.runtime import filesystem
from foldwright.sources.bucketed import is_bucketed, read_bucketed
from foldwright.sources.csv_files import read_csv_by_name
from foldwright.sources.schemas import SCHEMAS

MULTILINE_CONF_KEY = "spark.foldwright.multilineTables"
TABLES_WITH_FREE_TEXT = "basket_products,parcels"


def is_multiline(spark: SparkSession, name: str) -> bool:
    """Return whether a table's CSV may contain quoted line breaks, which costs an extra pass."""
    return name in spark.conf.get(MULTILINE_CONF_KEY, TABLES_WITH_FREE_TEXT).split(",")


def table_path(location: str, name: str) -> str:
    """Return the path of a table's Parquet file or folder."""
    return f"{location}/{name}.parquet"


def has_table(spark: SparkSession, location: str, name: str) -> bool:
    """Return whether the table is stored as Parquet under ``location``."""
    return filesystem.exists(spark, table_path(location, name))


def require_stored_columns(
    spark: SparkSession, location: str, name: str, columns: Sequence[str]
) -> None:
    """Raise an error listing any ``columns`` missing from a Parquet table.

    Missing Parquet columns would otherwise be read as null. CSV needs no such check because its
    reader already requires every declared column.
    """
    if has_table(spark, location, name):
        stored_df = spark.read.parquet(table_path(location, name))
        require_columns(stored_df.toDF(*map(str.lower, stored_df.columns)), columns)


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read ``name.parquet``, or else ``name.csv``, from ``location`` using its declared schema."""
    if is_bucketed(spark, table_path(location, name)):
        return read_bucketed(spark, table_path(location, name), SCHEMAS[name])
    if has_table(spark, location, name):
        return spark.read.schema(SCHEMAS[name]).parquet(table_path(location, name))
    if not filesystem.exists(spark, f"{location}/{name}.csv"):
        raise FileNotFoundError(
            f"neither {name}.parquet nor {name}.csv is in {location}"
        )
    multiline = is_multiline(spark, name)
    return read_csv_by_name(
        spark, f"{location}/{name}.csv", SCHEMAS[name], multiline=multiline
    )
