"""Build one product list per order from scored candidates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col
from pyspark.sql.types import StructType

from foldwright.operators.expected_f1 import f1_curves, with_best_f1_choice
from foldwright.operators.selection import ranked_candidates, threshold_lists, top_items
from foldwright.plans.baskets.inputs import read_orders, read_scores
from foldwright.runtime import filesystem
from foldwright.runtime.runs import Run
from foldwright.runtime.workspace import checkpoint
from foldwright.sources.csv_files import read_csv_by_name, write_csv
from foldwright.sources.model_folder import discover_models, read_model_files
from foldwright.sources.tables import table_path

# Products scoring above THRESHOLD are selected; expected F1 considers those above CANDIDATE_CUTOFF.
THRESHOLD = 0.22
CANDIDATE_CUTOFF = 0.036

SCORE_COLUMNS = ("order_id", "product_id", "prediction")
NONE_PROBABILITY_SCHEMA = "order_id BIGINT, none_chance DOUBLE"


def lists_above_threshold(
    orders: DataFrame, scores: DataFrame, threshold: float
) -> DataFrame:
    """Return each order's ``products`` scoring above the threshold, or ``None``."""
    lists = threshold_lists(orders, scores, *SCORE_COLUMNS, threshold)
    return lists.withColumnsRenamed({"items": "products", "n_items": "n_products"})


def best_f1_lists(scores: DataFrame, cutoff: float = CANDIDATE_CUTOFF) -> DataFrame:
    """Return each scored order's ranked candidates and the selection that maximizes expected F1."""
    selections = with_best_f1_choice(ranked_candidates(scores, *SCORE_COLUMNS, cutoff))
    return selections.withColumnRenamed("items", "products")


def publish_lists(run: Run, lists: DataFrame) -> DataFrame:
    """Write ``order_id,products`` as CSV and return the same checkpointed rows."""
    lists = checkpoint(lists)
    write_csv(lists.select("order_id", "products"), run.path("products.csv"))
    return lists


def top_products(spark: SparkSession, location: str, *, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` products by probability for each scored order."""
    return top_items(read_scores(spark, location), *SCORE_COLUMNS, limit).selectExpr(
        "order_id", "rank AS product_rank", "product_id", "probability"
    )


def expected_f1_curves(
    spark: SparkSession, location: str, *, cutoff: float = CANDIDATE_CUTOFF
) -> DataFrame:
    """Compute expected F1 for each order and list length ``k``, with and without ``None``."""
    return (
        ranked_candidates(read_scores(spark, location), *SCORE_COLUMNS, cutoff)
        .select("order_id", f1_curves("probabilities").alias("curves"))
        .selectExpr(
            "order_id",
            "posexplode(arrays_zip(curves.f1_plain, curves.f1_with_none)) AS (k, point)",
        )
        .select("order_id", "k", "point.*")
    )


def threshold_job(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    *,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Select the products scoring above a fixed threshold for each test order."""
    with Run(spark, "basket_threshold", output) as run:
        test_orders = read_orders(spark, location, "test")
        return publish_lists(
            run,
            lists_above_threshold(test_orders, read_scores(spark, location), threshold),
        )


def best_f1_job(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    *,
    cutoff: float = CANDIDATE_CUTOFF,
) -> DataFrame:
    """Select the product list with the highest expected F1 for each scored order."""
    with Run(spark, "basket_best_f1", output) as run:
        lists = best_f1_lists(read_scores(spark, location), cutoff)
        columns = ["order_id", "products", "best_k", "with_none", "expected_f1"]
        return publish_lists(run, lists.select(*columns))


def ensemble_job(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    *,
    none_chances: str | None = None,
    cutoff: float = CANDIDATE_CUTOFF,
) -> DataFrame:
    """Average the models' reorder scores in a directory and select product lists by expected F1.

    Duplicate scores for a model, order and product are reduced to their maximum. ``none_chances``
    is an optional CSV path with a ``none_chance`` per ``order_id``. Where present, this overrides
    the probability that no candidate is bought; duplicates again use the maximum.
    """
    with Run(spark, "basket_ensemble", output) as run:
        schema = StructType.fromDDL(NONE_PROBABILITY_SCHEMA)
        models = discover_models(spark, location)
        if none_chances is None:
            overrides = spark.createDataFrame([], schema)
        else:
            overrides = read_csv_by_name(spark, none_chances, schema)
            overrides_path = filesystem.qualify_path(spark, none_chances)
            models = {
                name: path for name, path in models.items() if path != overrides_path
            }
        if not models:
            raise FileNotFoundError(f"no MODEL.csv files are in {location}")
        run.report(models=list(models))

        (
            read_model_files(spark, models, "basket_scores")
            .groupBy("order_id", "product_id", "model")
            .agg(F.max("prediction").alias("prediction"))
            .groupBy("order_id", "product_id")
            .agg(avg("prediction").alias("prediction"))
            .write.parquet(table_path(run.folder, "basket_scores"))
        )
        ranked = ranked_candidates(
            read_scores(spark, run.folder), *SCORE_COLUMNS, cutoff
        )
        none_probs = overrides.groupBy("order_id").agg(
            F.max("none_chance").alias("none_chance")
        )
        selections = with_best_f1_choice(
            ranked.join(none_probs, "order_id", "left"), col("none_chance")
        )
        columns = [
            "none_chance",
            "items AS products",
            "best_k",
            "with_none",
            "expected_f1",
        ]
        return publish_lists(run, selections.selectExpr("order_id", *columns))
