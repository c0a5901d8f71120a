"""Ensembling of per-model duplicate probabilities."""

from pyspark.sql import DataFrame, SparkSession

from foldwright.operators.blending import mean_blend
from foldwright.plans.questions.inputs import read_pairs, read_scores
from foldwright.plans.questions.training import write_submission
from foldwright.runtime.runs import Run
from foldwright.runtime.workspace import checkpoint


def ensemble_job(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    *,
    models: str | None = None
) -> DataFrame:
    """Average all models' duplicate probabilities for every test pair.

    Scores are read from the ``models`` directory, which defaults to ``location``. Pairs that no
    model has scored are kept with a null probability.
    """
    with Run(spark, "question_ensemble", output) as run:
        scores = read_scores(spark, models or location).filter(
            "probability IS NOT NULL"
        )
        test_ids = (
            read_pairs(spark, location).filter("is_duplicate IS NULL").select("pair_id")
        )
        blended = test_ids.join(
            mean_blend(scores, "pair_id", ["probability"]), "pair_id", "left"
        )
        result = checkpoint(blended.fillna({"n_models": 0}))
        write_submission(result, run.path("duplicates.csv"))
        return result
