"""Train and save the reorder model once, then reuse it to predict products for upcoming orders.

Purchase history grows daily, but buying habits change slowly. Scoring therefore builds features
from the current history and loads only the trees and category indexes from the model store.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from foldwright.models.binary_boosting import BinaryBoosting
from foldwright.models.store import resolve_model_path
from foldwright.plans.baskets.features import build_eval_set_candidates
from foldwright.plans.baskets.inputs import read_lines, read_orders, read_scores
from foldwright.plans.baskets.jobs import CANDIDATE_MODEL
from foldwright.plans.baskets.lists import (
    THRESHOLD,
    lists_above_threshold,
    publish_lists,
)
from foldwright.plans.baskets.reorder_model import ReorderModel
from foldwright.runtime.runs import Run
from foldwright.runtime.sizing import with_reliable_size
from foldwright.runtime.workspace import materialize, scratch_path
from foldwright.sources.tables import table_path


def training_job(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    *,
    model: str | None = None,
    learner: BinaryBoosting = CANDIDATE_MODEL,
) -> DataFrame:
    """Fit the reorder model on the train orders and save it as a new version.

    ``model`` is the store path (default ``OUTPUT/model``). Return a one-row summary of the version.
    """
    store_path = resolve_model_path(output, model)
    with Run(spark, "basket_training", output) as run:
        examples = materialize(
            build_eval_set_candidates(
                spark, location, "train", read_lines(spark, location)
            )
        )
        fitted_model = ReorderModel.fit(examples, learner)
        metrics = {
            "version": fitted_model.save(spark, store_path),
            "n_examples": examples.count(),
            "n_trees": fitted_model.trees.rounds,
            "training_log_loss": fitted_model.trees.training_error,
        }
        run.report(model=store_path, **metrics)
        schema = "version INT, n_examples BIGINT, n_trees INT, training_log_loss DOUBLE"
        return spark.createDataFrame([metrics], schema)


def scoring_job(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    *,
    model: str | None = None,
    version: int | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Predict each test order's reorders with a saved model, without reading train lines.

    Scores are saved as a table in the run directory, which the expected-F1 job can use as input.
    """
    loaded_model = ReorderModel.load(spark, resolve_model_path(output, model), version)
    with Run(spark, "basket_scoring", output) as run:
        candidates = build_eval_set_candidates(
            spark, location, "test", read_lines(spark, location, "prior")
        )
        loaded_model.score(candidates).write.parquet(
            table_path(run.folder, "basket_scores")
        )
        orders = read_orders(spark, location, "test")
        scores = read_scores(spark, run.folder)
        lists = publish_lists(run, lists_above_threshold(orders, scores, threshold))
        run.report(version=loaded_model.version, candidates=scores.count())
        return lists.withColumn("model_version", lit(loaded_model.version))


def stored_model_job(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    *,
    learner: BinaryBoosting = CANDIDATE_MODEL,
) -> DataFrame:
    """Train and save the reorder model, then load it to predict the test orders' products."""
    output = output or scratch_path(spark, "basket-model")
    training_job(spark, location, output, learner=learner)
    return scoring_job(spark, location, output)
