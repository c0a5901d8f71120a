"""Read and validate orders, order lines and the product catalogue."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from foldwright.functions.expressions import alias_columns
from foldwright.operators.columns import union_with_tag
from foldwright.operators.joins import lookup_join
from foldwright.runtime.filesystem import literal_glob
from foldwright.runtime.runs import report
from foldwright.runtime.sizing import estimate_partition_count
from foldwright.sources.csv_files import read_csv_by_name, read_csv_checked
from foldwright.sources.schemas import SCHEMAS, drop_fields
from foldwright.sources.stored import (
    compute_files_fingerprint,
    list_files,
    get_or_create_snapshot,
)
from foldwright.sources.tables import has_table, read_table, table_path

LINE_SETS = ("prior", "train")
LINE_FIELDS = drop_fields(SCHEMAS["basket_lines"], "line_set")

# Data quality checks, as SQL aggregates over one row per order id found in the lines.
INPUT_CHECKS = {
    "prior_and_train": "count_if(in_prior AND in_train)",
    "prior_and_test": "count_if(in_prior AND eval_set = 'test')",
    "train_and_test": "count_if(in_train AND eval_set = 'test')",
    "unknown_order": "sum(if(eval_set IS NULL, lines, 0))",
    "unknown_product": "sum(unlisted_lines)",
    "repeated_pair": "sum(repeated_products)",
}


def read_orders(
    spark: SparkSession, location: str, eval_set: str | None = None
) -> DataFrame:
    """Read orders, optionally filtered by ``eval_set``."""
    orders = read_table(spark, location, "basket_orders")
    return orders if eval_set is None else orders.filter(orders["eval_set"] == eval_set)


def get_line_paths(location: str) -> dict[str, str]:
    """Return the CSV path for each line set."""
    return {
        line_set: f"{location}/basket_lines_{line_set}.csv" for line_set in LINE_SETS
    }


def read_lines(
    spark: SparkSession, location: str, line_set: str | None = None
) -> DataFrame:
    """Read order lines from the table or per-set CSVs, optionally filtered by ``line_set``."""
    if has_table(spark, location, "basket_lines"):
        lines = read_table(spark, location, "basket_lines")
    else:
        paths = get_line_paths(location)
        selected_sets = LINE_SETS if line_set is None else [line_set]
        lines_by_set = {
            name: read_csv_by_name(spark, paths[name], LINE_FIELDS)
            for name in selected_sets
        }
        lines = union_with_tag(lines_by_set, "line_set")
    return lines if line_set is None else lines.filter(lines["line_set"] == line_set)


def list_line_files(spark: SparkSession, location: str) -> DataFrame:
    """List the source files of :func:`read_lines`; ``form`` is ``table`` or the CSV's line set."""
    table_exists = has_table(spark, location, "basket_lines")
    paths = (
        {"table": table_path(location, "basket_lines")}
        if table_exists
        else get_line_paths(location)
    )
    return union_with_tag(
        {form: list_files(spark, [path]) for form, path in paths.items()}, "form"
    )


def read_line_files(files: DataFrame) -> DataFrame:
    """Read order lines from a subset of :func:`list_line_files` without opening other files."""
    spark = files.sparkSession
    paths = dict(
        files.groupBy("form").agg(*alias_columns(paths="collect_list(path)")).collect()
    )
    parquet_paths = map(literal_glob, paths.pop("table", []))
    lines = spark.read.schema(SCHEMAS["basket_lines"]).parquet(*parquet_paths)
    lines_by_set = {
        name: read_csv_by_name(spark, csv_paths, LINE_FIELDS)
        for name, csv_paths in paths.items()
    }
    return (
        lines.unionByName(union_with_tag(lines_by_set, "line_set"))
        if lines_by_set
        else lines
    )


def read_catalogue(spark: SparkSession, location: str) -> DataFrame:
    """Read each product's aisle and department."""
    products = read_table(spark, location, "basket_products")
    return products.select("product_id", "aisle_id", "department_id")


def read_scores(spark: SparkSession, location: str) -> DataFrame:
    """Read scored candidates: ``order_id``, ``product_id`` and ``prediction``."""
    return read_table(spark, location, "basket_scores")


def load_lines(
    spark: SparkSession, paths: Mapping[str, str], destination: str
) -> DataFrame:
    """Load each line set's CSV into a table and return the accepted records.

    Records that fail schema validation go to the ``status=rejected`` partition with their raw text
    and source file. Loading is idempotent: the same files are parsed and written only once.
    """

    def write_snapshot(output_path: str) -> None:
        lines_by_set = {
            name: read_csv_checked(spark, path, LINE_FIELDS)
            for name, path in paths.items()
        }
        status_expr = "if(raw_text IS NULL, 'accepted', 'rejected') AS status"
        records = union_with_tag(lines_by_set, "line_set").selectExpr("*", status_expr)
        records.write.partitionBy("status").parquet(output_path)

    fingerprint = compute_files_fingerprint(spark, list(paths.values()), dict(paths))
    snapshot_path = get_or_create_snapshot(
        spark, destination, fingerprint, write_snapshot
    )
    schema = f"{SCHEMAS['basket_lines'].toDDL()}, status STRING"
    records = spark.read.schema(schema).parquet(snapshot_path)
    counts = {
        "accepted": 0,
        "rejected": 0,
        **dict(records.groupBy("status").count().collect()),
    }
    report("load_lines", **counts, table=snapshot_path)
    return records.filter("status = 'accepted'").drop("status")


def split_check(spark: SparkSession, location: str) -> DataFrame:
    """Check that prior, train and test orders are disjoint and that lines refer to known ids.

    Return one row per check with its violation count. All checks share one pass over the lines.
    """
    known_products = read_catalogue(spark, location).selectExpr(
        "product_id", "true AS listed"
    )
    lines = read_lines(spark, location)
    orders = read_orders(spark, location)
    orders = orders.select("order_id", "eval_set")
    num_partitions = estimate_partition_count(lines)

    def repartition_if_needed(df: DataFrame, *keys: str) -> DataFrame:
        return df if num_partitions is None else df.repartition(num_partitions, *keys)

    pairs = (
        repartition_if_needed(lines, "order_id", "product_id")
        .groupBy("order_id", "product_id")
        .agg(
            *alias_columns(
                lines="count(*)",
                in_prior="max(line_set = 'prior')",
                in_train="max(line_set = 'train')",
            )
        )
    )
    flagged_pairs = lookup_join(
        pairs, known_products, ["product_id"], key_source=lines, bounded=True
    )
    order_stats = (
        repartition_if_needed(flagged_pairs, "order_id")
        .groupBy("order_id")
        .agg(
            *alias_columns(
                lines="sum(lines)",
                in_prior="max(in_prior)",
                in_train="max(in_train)",
                unlisted_lines="sum(if(listed, 0, lines))",
                repeated_products="count_if(lines > 1)",
            )
        )
        .join(repartition_if_needed(orders, "order_id"), "order_id", "left")
    )
    return (
        order_stats.agg(*alias_columns(**INPUT_CHECKS))
        .fillna(0)
        .unpivot([], list(INPUT_CHECKS), "check_name", "violations")
        .selectExpr("*", "violations = 0 AS passed")
    )
