"""Rent and interest statistics per group of listings."""

from pyspark.sql import DataFrame, SparkSession

from foldwright.operators.group_stats import target_stats
from foldwright.operators.quantiles import approximate_quantiles
from foldwright.operators.target_encoding import class_counts
from foldwright.plans.listings.inputs import CLASSES, is_in_split, read_listings

CLASS_COUNTS = {f"n_{name}": name for name in CLASSES}


def manager_price_stats(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate rents by manager: size, count, sum, mean, min, max, exact median and stddev."""
    statistics = ["size", "count", "sum", "mean", "min", "max", "median", "std"]
    return target_stats(
        read_listings(spark, location), ["manager_id"], ["price"], statistics
    )


def manager_class_counts(spark: SparkSession, location: str) -> DataFrame:
    """Count each manager's training listings by interest level."""
    train = (
        read_listings(spark, location)
        .filter(is_in_split("train"))
        .dropna(subset="manager_id")
    )
    return class_counts(train, ["manager_id"], "interest_level", CLASS_COUNTS)


def approximate_price_medians(
    spark: SparkSession, location: str, *, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate median rent by bedroom count with a one-pass sketch, for very large groups."""
    listings = read_listings(spark, location).filter("bedrooms IS NOT NULL")
    return (
        approximate_quantiles(listings, ["bedrooms"], "price", 2, rank_error)
        .filter("edge_no = 1")
        .selectExpr("bedrooms", "n_values AS n_prices", "edge AS median_price")
    )
