"""Shared joins and aggregations for purchase history.

Order lines are first aggregated to one row per user and product. This limits each user's row count
to the number of products, so user and product statistics need no distinct counts and avoid skew.
"""

from pyspark.sql import DataFrame

from foldwright.functions.expressions import alias_columns
from foldwright.operators.joins import lookup_join
from foldwright.operators.sort_keys import SortKey
from foldwright.runtime.sizing import repartition_by_size

REPEAT_RATIOS = (
    "try_divide(prod_second_buys, prod_first_buys) AS prod_reorder_prob",
    "try_divide(prod_reorders, prod_lines) AS prod_reorder_ratio",
    "1 + try_divide(prod_reorders, prod_first_buys) AS prod_reorder_times",
)


def join_orders(lines: DataFrame, orders: DataFrame, *order_columns: str) -> DataFrame:
    """Inner join lines to orders, adding ``user_id`` and the given order columns."""
    order_lookup = orders.select("order_id", "user_id", *order_columns)
    return lookup_join(
        lines, order_lookup, ["order_id"], "inner", bounded=True, hashed=True
    )


def last_order_agg(*columns: str) -> str:
    """Build a SQL aggregate returning the latest order's number, id and ``columns`` as a struct."""
    return f"max(struct({', '.join(['order_number', 'order_id', *columns])}))"


def aggregate_by_user_product(history: DataFrame, **aggregates: str) -> DataFrame:
    """Group by user and product and compute the named aggregates."""
    keys = ["user_id", "product_id"]
    return (
        repartition_by_size(history, keys)
        .groupBy(*keys)
        .agg(*alias_columns(**aggregates))
    )


def pairs_with_last_order(
    lines: DataFrame, orders: DataFrame, *order_columns: str, **aggregates: str
) -> DataFrame:
    """Aggregate lines by user and product, with the :func:`last_order_agg` struct as ``latest``."""
    sort_key = SortKey.fit(orders, ["order_number", "order_id", *order_columns])
    history = join_orders(
        lines, orders.selectExpr("*", f"{sort_key.packed} AS _order"), "_order"
    )
    pairs = aggregate_by_user_product(history, **aggregates, _order="max(_order)")
    return pairs.selectExpr(
        "* EXCEPT (_order)", f"{sort_key.unpacked('_order')} AS latest"
    )


def product_repeat_stats(pairs: DataFrame) -> DataFrame:
    """Compute sales and repeat buyers per product from per-user ``lines`` and ``reorders``."""
    return pairs.groupBy("product_id").agg(
        *alias_columns(
            prod_lines="sum(lines)",
            prod_reorders="sum(reorders)",
            prod_first_buys="count(*)",
            prod_second_buys="count_if(lines > 1)",
        )
    )


def product_popularity(lines: DataFrame) -> DataFrame:
    """Compute line count, reorder count and reorder rate per product. Supports streaming input."""
    return lines.groupBy("product_id").agg(
        *alias_columns(
            product_orders="count(*)",
            product_reorders="sum(reordered)",
            product_reorder_rate="sum(reordered) / count(*)",
        )
    )


def all_order_interval_stats(orders: DataFrame) -> DataFrame:
    """Compute each user's order count and mean days between orders, across all orders."""
    return orders.groupBy("user_id").agg(
        *alias_columns(
            nb_orders="count(*)",
            average_days_between_orders="avg(days_since_prior_order)",
        )
    )


def prior_order_interval_stats(orders: DataFrame) -> DataFrame:
    """Compute each user's last order number and total and mean interval, from prior orders only."""
    return (
        orders.filter("eval_set = 'prior'")
        .groupBy("user_id")
        .agg(
            *alias_columns(
                user_total_orders="int(max(order_number))",
                user_sum_days="coalesce(sum(days_since_prior_order), 0)",
                user_mean_days="avg(days_since_prior_order)",
            )
        )
    )
