"""Bucketed Parquet tables for shuffle-free joins and aggregations on the bucket key.

Spark only reads bucket specs from its catalog, so the spec is also saved in a sidecar file.
Any later session can register the table from that metadata, with or without a shared metastore.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

from foldwright.functions.expressions import quoted
from foldwright.runtime import filesystem

BUCKET_METADATA_FILE = "_buckets.json"


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit, leaving its files intact."""
    table_name = f"foldwright_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_bucketed(df: DataFrame, path: str, key: str, num_buckets: int) -> None:
    """Write a new table with one sorted file per bucket, or several for skewed buckets."""
    spark = df.sparkSession
    if filesystem.exists(spark, path):
        raise FileExistsError(path)
    bucketed_df = df.withColumn("_bucket", pmod(F.hash(key), lit(num_buckets)))
    writer = bucketed_df.hint("rebalance", "_bucket").drop("_bucket").write
    with _temporary_table_name(spark) as table_name:
        location = filesystem.qualify_path(spark, path)
        writer.bucketBy(num_buckets, key).sortBy(key).saveAsTable(
            table_name, "parquet", path=location
        )
    filesystem.write_text(
        spark,
        f"{path}/{BUCKET_METADATA_FILE}",
        json.dumps({"key": key, "buckets": num_buckets}),
    )


def is_bucketed(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` holds a complete table written by :func:`write_bucketed`."""
    return bool(filesystem.find(spark, path, BUCKET_METADATA_FILE))


def read_bucketed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a bucketed table, exposing its bucket spec to the query planner."""
    metadata = json.loads(filesystem.read_text(spark, f"{path}/{BUCKET_METADATA_FILE}"))
    key = quoted(metadata["key"])
    location = filesystem.qualify_path(spark, path)
    escaped_path = location.replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet CLUSTERED BY ({key})"
            f" SORTED BY ({key}) INTO {int(metadata['buckets'])} BUCKETS LOCATION '{escaped_path}'"
        )
        return spark.table(table_name)
