"""Feature tables with one row per train or test order and product its user previously bought."""

from pyspark.sql import DataFrame, SparkSession

from foldwright.functions.dates import circular_hour_distance
from foldwright.functions.expressions import alias_columns
from foldwright.operators.joins import (
    fan_out_join,
    find_hot_keys,
    lookup_join,
    with_membership_flag,
)
from foldwright.plans.baskets.history import (
    REPEAT_RATIOS,
    pairs_with_last_order,
    aggregate_by_user_product,
    product_popularity,
    product_repeat_stats,
    all_order_interval_stats,
    prior_order_interval_stats,
    join_orders,
)
from foldwright.plans.baskets.inputs import read_catalogue, read_lines, read_orders
from foldwright.runtime.sizing import with_reliable_size
from foldwright.runtime.workspace import materialize

# Estimated product count for a user with very many orders; used only for task sizing.
BULK_BUYER_PRODUCTS = 1000


def _expand_to_orders(
    user_products: DataFrame,
    orders: DataFrame,
    interval_stats: DataFrame,
    **user_aggs: str,
) -> DataFrame:
    """Join each train or test order to its user's statistics, with one row per purchased product.

    Both sides of the fan-out join are materialized, so adaptive query execution can split the rows
    of a user with very many products. The orders of a user with very many orders are salted.
    """
    user_stats = (
        user_products.groupBy("user_id")
        .agg(*alias_columns(**user_aggs))
        .join(interval_stats, "user_id")
    )
    target_orders = orders.filter("eval_set IN ('train', 'test')").drop(
        "order_number", "order_dow"
    )
    hot_keys = find_hot_keys(target_orders, ["user_id"], BULK_BUYER_PRODUCTS)
    enriched_orders = materialize(
        fan_out_join(target_orders, user_stats, ["user_id"], "order_id", hot_keys)
    )
    return fan_out_join(
        enriched_orders, user_products, ["user_id"], "order_id", hot_keys
    )


def build_candidate_table(
    orders: DataFrame, lines: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Build candidates with 19 features and a ``label`` marking products in the train order."""
    prior_lines = lines.filter("line_set = 'prior'")
    user_products = materialize(
        pairs_with_last_order(
            prior_lines,
            orders,
            "order_hour_of_day",
            up_orders="count(*)",
            up_average_pos_in_cart="avg(add_to_cart_order)",
        )
    )
    user_aggs = {
        "user_total_items": "sum(up_orders)",
        "total_distinct_items": "count(*)",
    }
    unlabelled_df = _expand_to_orders(
        user_products, orders, all_order_interval_stats(orders), **user_aggs
    )
    train_lines = lines.filter("line_set = 'train'")
    candidates = with_membership_flag(
        unlabelled_df, train_lines, ["order_id", "product_id"], "bought"
    )
    product_stats = with_reliable_size(
        product_popularity(prior_lines).join(catalogue, "product_id", "left")
    )
    return lookup_join(
        candidates, product_stats, ["product_id"], key_source=prior_lines
    ).select(
        "order_id",
        "product_id",
        "eval_set",
        *alias_columns(
            label="if(eval_set = 'train', bought, NULL)",
            user_total_orders="nb_orders",
            user_total_items="user_total_items",
            total_distinct_items="total_distinct_items",
            user_average_days_between_orders="average_days_between_orders",
            user_average_basket="user_total_items / nb_orders",
            order_hour_of_day="int(order_hour_of_day)",
            days_since_prior_order="double(days_since_prior_order)",
            days_since_ratio="try_divide(days_since_prior_order, average_days_between_orders)",
        ),
        "aisle_id",
        "department_id",
        "product_orders",
        "product_reorders",
        "product_reorder_rate",
        "up_orders",
        *alias_columns(
            up_orders_ratio="up_orders / nb_orders",
            up_average_pos_in_cart="up_average_pos_in_cart",
            up_reorder_rate="up_orders / nb_orders",
            up_orders_since_last="nb_orders - latest.order_number",
            up_delta_hour_vs_last=circular_hour_distance(
                "order_hour_of_day", "latest.order_hour_of_day"
            ),
        ),
    )


def build_eval_set_candidates(
    spark: SparkSession, location: str, eval_set: str, lines: DataFrame
) -> DataFrame:
    """Build candidates for one ``eval_set``. Other users' lines only affect product popularity."""
    users = with_reliable_size(
        read_orders(spark, location, eval_set).select("user_id").distinct()
    )
    orders = materialize(
        lookup_join(read_orders(spark, location), users, ["user_id"], "left_semi")
    )
    candidates = build_candidate_table(orders, lines, read_catalogue(spark, location))
    return candidates.filter(candidates["eval_set"] == eval_set)


def build_wide_table(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Build candidates with product, user and user-product statistics and a ``reordered`` label."""
    # Aggregate train and prior lines together to avoid a separate join for the label.
    prior_filter = "FILTER (WHERE line_set = 'prior')"
    totals = aggregate_by_user_product(
        join_orders(lines, orders, "order_number"),
        lines=f"count(*) {prior_filter}",
        reorders=f"sum(reordered) {prior_filter}",
        later_lines=f"count_if(order_number > 1) {prior_filter}",
        first_number=f"int(min(order_number) {prior_filter})",
        last_number=f"int(max(order_number) {prior_filter})",
        cart_position=f"avg(add_to_cart_order) {prior_filter}",
        bought_again="max(if(line_set = 'train', reordered, 0))",
    )
    user_products = materialize(totals.filter("lines > 0"))
    candidates = _expand_to_orders(
        user_products,
        orders,
        prior_order_interval_stats(orders),
        user_total_products="sum(lines)",
        user_distinct_products="count(*)",
        user_reorder_ratio="try_divide(sum(reorders), sum(later_lines))",
    )
    product_stats = with_reliable_size(product_repeat_stats(user_products))
    return lookup_join(
        candidates, product_stats, ["product_id"], key_source=user_products
    ).selectExpr(
        "order_id",
        "product_id",
        "user_id",
        "eval_set",
        "double(days_since_prior_order) AS time_since_last_order",
        "prod_lines",
        "prod_reorders",
        "prod_first_buys",
        "prod_second_buys",
        *REPEAT_RATIOS,
        "user_total_orders",
        "user_sum_days",
        "user_mean_days",
        "user_total_products",
        "user_distinct_products",
        "user_reorder_ratio",
        "try_divide(user_total_products, user_total_orders) AS user_average_basket",
        "lines AS up_order_count",
        "first_number AS up_first_order_number",
        "last_number AS up_last_order_number",
        "cart_position AS up_average_cart_position",
        "try_divide(lines, user_total_orders) AS up_order_rate",
        "user_total_orders - last_number AS up_order_since_last_order",
        "try_divide(lines, user_total_orders - first_number + 1) up_order_rate_since_first_order",
        "if(eval_set = 'train', int(bought_again), NULL) AS reordered",
    )


def candidate_features(spark: SparkSession, location: str) -> DataFrame:
    """Return features and a label per train or test order and previously purchased product."""
    orders = read_orders(spark, location)
    lines = read_lines(spark, location)
    return build_candidate_table(orders, lines, read_catalogue(spark, location))


def wide_features(spark: SparkSession, location: str) -> DataFrame:
    """Return product, user and user-product statistics joined to each user's latest order."""
    return build_wide_table(read_orders(spark, location), read_lines(spark, location))
