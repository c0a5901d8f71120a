"""Streaming jobs that incrementally update purchase statistics from order lines."""

from pyspark.sql import DataFrame, SparkSession

from foldwright.plans.baskets.history import (
    last_order_agg,
    aggregate_by_user_product,
    product_popularity,
    join_orders,
)
from foldwright.plans.baskets.inputs import read_catalogue, read_orders
from foldwright.plans.baskets.upkeep import LAST_ORDER_AGGREGATES
from foldwright.runtime.sizing import repartition_by_size
from foldwright.sources.keyed_table import KeyedTable
from foldwright.streaming.runner import AVAILABLE_NOW, Schedule, StreamJob

PRODUCT_SCHEMA = (
    "product_id BIGINT, aisle_id BIGINT, department_id BIGINT, product_orders BIGINT, "
    "product_reorders BIGINT, product_reorder_rate DOUBLE"
)
PURCHASE_SCHEMA = "order_id BIGINT, product_id BIGINT"
USER_PRODUCT_SCHEMA = (
    "user_id BIGINT, product_id BIGINT, n_orders BIGINT, first_order_number INT, "
    "last_order_number INT, last_order_id BIGINT"
)


def product_stats(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    *,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update each product's order count and reorder rate.

    Running totals are held in streaming state, one row per product. Updated rows are upserted.
    """
    job = StreamJob(spark, "product_stats", output, schedule)
    products_table = KeyedTable(
        spark, job.path("products"), PRODUCT_SCHEMA, ["product_id"]
    )
    catalogue_df = read_catalogue(spark, location)

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        if products_table.has_batch(batch_id):
            # Streaming state is only committed if the batch is fully consumed, even on a replay.
            batch_df.write.format("noop").mode("append").save()
        else:
            products_table.upsert(
                batch_df.join(catalogue_df, "product_id", "left"), batch_id
            )

    prior_lines_df = job.arrivals(location, "basket_lines").filter("line_set = 'prior'")
    job.for_each_batch(product_popularity(prior_lines_df), process_batch)
    return products_table.read()


def user_product_history(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    *,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update purchase history per user and product, deduplicating order lines.

    Duplicates can arrive arbitrarily late, so no watermark could safely expire streaming state.
    Previously processed purchases are tracked in a table instead.
    """
    job = StreamJob(spark, "user_product_history", output, schedule)
    purchase_keys = ["order_id", "product_id"]
    purchases_table = KeyedTable(
        spark, job.path("purchases"), PURCHASE_SCHEMA, purchase_keys
    )
    history_table = KeyedTable(
        spark, job.path("history"), USER_PRODUCT_SCHEMA, ["user_id", "product_id"]
    )
    orders_df = read_orders(spark, location)
    merge_aggs = {
        "n_orders": "sum(n_orders)",
        "first_order_number": "min(first_order_number)",
        **LAST_ORDER_AGGREGATES,
    }

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        purchases_table.insert_new(
            repartition_by_size(batch_df, purchase_keys).distinct(), batch_id
        )
        totals_df = aggregate_by_user_product(
            join_orders(purchases_table.read_last_batch(), orders_df, "order_number"),
            n_orders="count(*)",
            first_order_number="int(min(order_number))",
            last_order_number="int(max(order_number))",
            last_order_id=f"{last_order_agg()}.order_id",
        )
        history_table.merge(totals_df, batch_id, merge_aggs)

    job.for_each_batch(
        job.arrivals(location, "basket_lines").select(*purchase_keys), process_batch
    )
    return history_table.read()
