"""Streaming job that scores incoming question pairs."""

from pyspark.sql import DataFrame, SparkSession

from foldwright.plans.questions.cleaning import RULES_ONLY, Cleaning, read_tokens
from foldwright.plans.questions.inputs import read_word_vectors
from foldwright.plans.questions.training import (
    IS_LABELLED,
    DuplicateModel,
    learn_duplicates,
)
from foldwright.runtime.runs import report
from foldwright.runtime.workspace import materialize
from foldwright.sources.keyed_table import KeyedTable
from foldwright.sources.stored import get_or_create_snapshot
from foldwright.streaming.runner import AVAILABLE_NOW, Schedule, StreamJob

SCORE_SCHEMA = (
    "pair_id BIGINT, forward_score DOUBLE, backward_score DOUBLE, probability DOUBLE"
)


def score_pairs(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    *,
    schedule: Schedule = AVAILABLE_NOW,
    cleaning: Cleaning = RULES_ONLY,
    seed: int = 0,
) -> DataFrame:
    """Score incoming unlabelled pairs in both directions with a saved duplicate classifier.

    The classifier is trained on the labelled pairs on the first run, so scores are consistent
    across restarts. Words unseen in training are still matched by spelling and keep their vectors.
    """
    job = StreamJob(spark, "question_scoring", output, schedule)

    def train_and_save(path: str) -> None:
        labelled_df = materialize(
            read_tokens(spark, location, cleaning).filter(IS_LABELLED)
        )
        _, classifier, loss = learn_duplicates(
            labelled_df, read_word_vectors(spark, location), seed
        )
        report("question_scoring", validation_log_loss=loss)
        DuplicateModel(classifier, cleaning).save(path)

    model_path = get_or_create_snapshot(
        spark, job.path("models"), "classifier", train_and_save
    )
    model = DuplicateModel.load(spark, model_path)
    scores_table = KeyedTable(spark, job.path("scores"), SCORE_SCHEMA, ["pair_id"])
    stream_df = job.arrivals(location, "question_pairs").filter(f"NOT {IS_LABELLED}")
    job.for_each_batch(
        stream_df,
        lambda batch_df, batch_id: scores_table.upsert(model.score(batch_df), batch_id),
    )
    return scores_table.read()
