"""Bucketed storage for orders and order lines, so they can be joined without a shuffle.

Nearly every basket job first joins lines to orders to get ``user_id``, shuffling the largest table
each time. Bucketing both tables identically by ``order_id`` shuffles them once, at write time.
"""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from foldwright.functions.expressions import alias_columns
from foldwright.plans.baskets.inputs import read_lines, read_orders
from foldwright.runtime.concurrency import run_concurrently
from foldwright.runtime.runs import Run
from foldwright.runtime.sizing import estimated_bytes
from foldwright.runtime.workspace import scratch_path
from foldwright.sources.bucketed import write_bucketed
from foldwright.sources.stored import content_fingerprint, get_or_create_snapshot
from foldwright.sources.tables import read_table, table_path

BUCKET_BYTES = 128 * 2**20


def write_bucketed_tables(
    spark: SparkSession, location: str, store_path: str, buckets: int | None = None
) -> str:
    """Snapshot the basket tables under ``store_path`` and return a path any basket job can read.

    An existing complete snapshot of the same data is reused. By default each bucket holds about
    ``BUCKET_BYTES`` of lines (one task's input), with at least one bucket per shuffle partition.
    """
    tables_to_bucket = {
        "basket_orders": read_orders(spark, location),
        "basket_lines": read_lines(spark, location),
    }
    products = read_table(spark, location, "basket_products")
    fingerprint_tasks = [
        partial(content_fingerprint, table) for table in tables_to_bucket.values()
    ]
    fingerprint = content_fingerprint(
        products, run_concurrently(spark, *fingerprint_tasks), buckets
    )
    buckets = buckets or max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(estimated_bytes(tables_to_bucket["basket_lines"]) / BUCKET_BYTES),
    )

    def write_snapshot(output_path: str) -> None:
        products.write.parquet(table_path(output_path, "basket_products"))
        for name, table in tables_to_bucket.items():
            write_bucketed(table, table_path(output_path, name), "order_id", buckets)

    return get_or_create_snapshot(spark, store_path, fingerprint, write_snapshot)


def order_contents(spark: SparkSession, location: str) -> DataFrame:
    """Return every order with its counts of lines, distinct products and reordered products."""
    order_stats = (
        read_lines(spark, location)
        .groupBy("order_id", "product_id")
        .agg(*alias_columns(lines="count(*)", reordered="max(reordered)"))
        .groupBy("order_id")
        .agg(
            *alias_columns(
                n_lines="sum(lines)",
                n_products="count(*)",
                n_reordered="sum(reordered)",
            )
        )
    )
    orders = read_orders(spark, location).select("order_id", "user_id", "eval_set")
    return orders.join(order_stats, "order_id", "left").fillna(
        0, order_stats.columns[1:]
    )


def storage_job(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    *,
    buckets: int | None = None
) -> DataFrame:
    """Write bucketed orders and lines for downstream jobs and return per-order counts from them."""
    with Run(spark, "basket_storage", output or scratch_path(spark, "baskets")) as run:
        snapshot_path = write_bucketed_tables(
            spark, location, run.store("baskets"), buckets
        )
        run.report(location=snapshot_path)
        return order_contents(spark, snapshot_path)
