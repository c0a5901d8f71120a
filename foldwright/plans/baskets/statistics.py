"""Product, user and user-product statistics over prior order lines."""

from pyspark.sql import DataFrame, SparkSession

from foldwright.functions.expressions import alias_columns
from foldwright.operators.group_stats import group_stats
from foldwright.operators.ordering import with_row_numbers
from foldwright.plans.baskets.history import (
    REPEAT_RATIOS,
    last_order_agg,
    aggregate_by_user_product,
    product_repeat_stats,
    all_order_interval_stats,
    prior_order_interval_stats,
    join_orders,
)
from foldwright.plans.baskets.inputs import read_catalogue, read_lines, read_orders
from foldwright.runtime.sizing import repartition_by_size
from foldwright.runtime.workspace import materialize

# A HyperLogLog sketch with 2 ** 14 buckets has a standard error of 0.8%.
BUYER_SKETCH_BITS = 14


def _read_history(spark: SparkSession, location: str, *order_columns: str) -> DataFrame:
    lines = read_lines(spark, location, "prior")
    return join_orders(lines, read_orders(spark, location), *order_columns)


def product_stats(spark: SparkSession, location: str) -> DataFrame:
    """Compute popularity and repeat-purchase statistics for every catalogue product."""
    pairs = aggregate_by_user_product(
        _read_history(spark, location), lines="count(*)", reorders="sum(reordered)"
    )
    repeat_stats = product_repeat_stats(pairs)
    return (
        read_catalogue(spark, location)
        .join(repeat_stats, "product_id", "left")
        .fillna(0, repeat_stats.columns)
        .selectExpr("*", *REPEAT_RATIOS)
    )


def user_stats(spark: SparkSession, location: str) -> DataFrame:
    """Compute order frequency, basket size and reorder ratio per user, from prior orders only."""
    pairs = aggregate_by_user_product(
        _read_history(spark, location, "order_number"),
        lines="count(*)",
        reorders="sum(reordered)",
        later_lines="count_if(order_number > 1)",
    )
    purchase_stats = (
        repartition_by_size(pairs, ["user_id"])
        .groupBy("user_id")
        .agg(
            *alias_columns(
                user_total_products="sum(lines)",
                user_distinct_products="count(*)",
                user_reorder_ratio="try_divide(sum(reorders), sum(later_lines))",
            )
        )
    )
    return (
        prior_order_interval_stats(read_orders(spark, location))
        .join(purchase_stats, "user_id")
        .selectExpr(
            "*",
            "try_divide(user_total_products, user_total_orders) user_average_basket",
        )
    )


def user_product_stats(spark: SparkSession, location: str) -> DataFrame:
    """Compute purchase count, first and last order, and cart position per user and product."""
    return aggregate_by_user_product(
        _read_history(
            spark, location, "order_number", "order_dow", "order_hour_of_day"
        ),
        up_order_count="count(*)",
        first_number="min(order_number)",
        sum_cart_position="sum(add_to_cart_order)",
        latest=last_order_agg("order_dow", "order_hour_of_day"),
    ).selectExpr(
        "user_id",
        "product_id",
        "up_order_count",
        "int(first_number) AS up_first_order_number",
        "int(latest.order_number) AS up_last_order_number",
        "sum_cart_position",
        "sum_cart_position / up_order_count AS up_average_cart_position",
        "latest.order_id AS last_order_id",
        "int(latest.order_dow) AS last_order_dow",
        "int(latest.order_hour_of_day) AS last_order_hour",
    )


def user_product_sets(spark: SparkSession, location: str) -> DataFrame:
    """Return each user's sorted product set, with basket size and frequency over all orders."""
    pairs = aggregate_by_user_product(_read_history(spark, location), lines="count(*)")
    return (
        repartition_by_size(pairs, ["user_id"])
        .groupBy("user_id")
        .agg(
            *alias_columns(
                all_products="sort_array(collect_list(product_id))",
                total_distinct_items="count(*)",
                total_items="sum(lines)",
            )
        )
        .join(all_order_interval_stats(read_orders(spark, location)), "user_id")
        .selectExpr("*", "total_items / nb_orders AS average_basket")
    )


def purchase_sequence(spark: SparkSession, location: str) -> DataFrame:
    """Number order lines chronologically within each user and product."""
    lines = _read_history(spark, location, "order_number").selectExpr(
        "user_id", "product_id", "order_id", "int(order_number) AS order_number"
    )
    numbered = with_row_numbers(
        materialize(lines),
        ["user_id", "product_id"],
        ["order_number", "order_id"],
        "purchase_no",
    )
    return numbered.select(
        "user_id", "product_id", "purchase_no", "order_id", "order_number"
    )


def approximate_buyers(spark: SparkSession, location: str) -> DataFrame:
    """Count lines per product and estimate distinct buyers with a mergeable HyperLogLog sketch."""
    buyers_expr = f"hll_sketch_estimate(hll_sketch_agg(user_id, {BUYER_SKETCH_BITS}))"
    history = _read_history(spark, location)
    return history.groupBy("product_id").agg(
        *alias_columns(n_lines="count(*)", buyers=buyers_expr)
    )


def lines_with_product_stats(spark: SparkSession, location: str) -> DataFrame:
    """Enrich each order line with statistics grouped by product and line set."""
    aggregates = {
        "group_lines": "count(*)",
        "group_reorders": "sum(reordered)",
        "group_mean_position": "avg(add_to_cart_order)",
        "group_first_in_cart": "count_if(add_to_cart_order = 1)",
        "group_orders": "count(DISTINCT order_id)",
    }
    lines = read_lines(spark, location)
    keys = ["product_id", "line_set"]
    return group_stats(lines, keys, aggregates, attach=True, distinct=["order_id"])
