"""Streaming jobs for listings: feature encoding, scoring, weekly counts and model blending."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from foldwright.functions.dates import week_start
from foldwright.functions.expressions import alias_columns
from foldwright.models.boosting import Boosting
from foldwright.models.store import ModelStore
from foldwright.operators.blending import average_models, deduplicate_scores
from foldwright.operators.joins import lookup_join
from foldwright.operators.target_encoding import class_counts
from foldwright.plans.listings.encodings import MANAGER_SHARES
from foldwright.plans.listings.fitted_features import (
    bedroom_medians,
    with_bedroom_value,
)
from foldwright.plans.listings.inputs import (
    CLASSES,
    is_in_split,
    read_images,
    read_listings,
)
from foldwright.plans.listings.interest_model import (
    MODEL_KIND,
    SCORE_SCHEMA,
    InterestModel,
)
from foldwright.plans.listings.statistics import CLASS_COUNTS
from foldwright.plans.listings.stored_model import SERVING_MODEL, training_job
from foldwright.runtime.workspace import materialize, temporary_tables
from foldwright.sources.keyed_table import KeyedTable
from foldwright.sources.schemas import SCHEMAS
from foldwright.sources.stored import get_or_create_table
from foldwright.streaming.runner import AVAILABLE_NOW, Schedule, StreamJob

WEEK_SCHEMA = (
    "manager_id STRING, week_start DATE, n_low BIGINT, n_medium BIGINT, n_high BIGINT"
)
BLEND_SCHEMA = (
    "listing_id BIGINT, n_models BIGINT, low DOUBLE, medium DOUBLE, high DOUBLE"
)


def encode_listings(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    *,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Encode incoming test listings using statistics from the training set.

    The statistics are fitted and saved on the first run, so encoding is consistent across restarts.
    """
    job = StreamJob(spark, "listing_encoding", output, schedule)
    static_df = read_listings(spark, location)
    train_df = static_df.filter(is_in_split("train"))
    manager_counts_df = get_or_create_table(
        spark,
        job.path("encoders"),
        "managers",
        lambda: class_counts(
            train_df, ["manager_id"], "interest_level", MANAGER_SHARES
        ),
    )
    medians_df = get_or_create_table(
        spark, job.path("encoders"), "medians", lambda: bedroom_medians(train_df)
    )
    class_priors = manager_counts_df.agg(
        *[F.sum(name) / F.sum("n_labelled") for name in MANAGER_SHARES]
    ).first()
    share_cols = {
        name: coalesce(col(name) / col("n_labelled"), lit(prior))
        for name, prior in zip(MANAGER_SHARES, class_priors)
    }

    stream_df = job.arrivals(location, "listings").filter(is_in_split("test"))
    joined_df = lookup_join(
        stream_df, manager_counts_df, ["manager_id"], key_source=static_df
    )
    encoded_df = with_bedroom_value(joined_df, medians_df, key_source=static_df).select(
        "listing_id",
        *alias_columns(manager_listings="coalesce(n_labelled, 0)", **share_cols),
        "bedrooms_value",
    )
    return job.append(encoded_df, "encoded")


def score_listings(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    *,
    schedule: Schedule = AVAILABLE_NOW,
    model: str | None = None,
    learner: Boosting = SERVING_MODEL,
) -> DataFrame:
    """Predict the interest level of incoming unlabelled listings with the latest saved model.

    Each micro-batch reloads the model from the store at ``model``, so new versions are picked up
    without a restart. Each row records the model version that scored it. If ``model`` is omitted,
    the job trains its own model on the first run. Each listing is scored once, using the image
    timestamps available at that time.
    """
    job = StreamJob(spark, "listing_scoring", output, schedule)
    model_path = model or job.path("model")
    if model is None and not ModelStore(spark, model_path, MODEL_KIND).versions():
        training_job(spark, location, output, model=model_path, learner=learner)
    scores_table = KeyedTable(spark, job.path("scores"), SCORE_SCHEMA, ["listing_id"])

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        with temporary_tables():
            ids_df = materialize(batch_df.select("listing_id"))
            images_df = lookup_join(
                read_images(spark, location), ids_df, ["listing_id"], "left_semi"
            )
            scores_table.upsert(
                InterestModel.load(spark, model_path).score(batch_df, images_df),
                batch_id,
            )

    job.for_each_batch(
        job.arrivals(location, "listings").filter(is_in_split("test")), process_batch
    )
    return scores_table.read()


def manager_weekly_interest(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    *,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally count listings by manager, week and interest level, including late data.

    Weekly windows never close, so counts are stored in the output table instead of streaming state.
    """
    job = StreamJob(spark, "manager_weekly_interest", output, schedule)
    keys = ["manager_id", "week_start"]
    weekly_table = KeyedTable(spark, job.path("weeks"), WEEK_SCHEMA, keys)

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        counts_df = class_counts(batch_df, keys, "interest_level", CLASS_COUNTS).drop(
            "n_labelled"
        )
        weekly_table.merge(
            counts_df, batch_id, {name: F.sum(name) for name in CLASS_COUNTS}
        )

    stream_df = job.arrivals(location, "listings")
    week_col = week_start("created").alias("week_start")
    with_week_df = stream_df.select("manager_id", week_col, "interest_level")
    job.for_each_batch(with_week_df.dropna(), process_batch)
    return weekly_table.read()


def blend_scores(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    *,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally average each listing's scores across models, deduplicated by listing and model.

    Per-model scores are saved, and the mean is recomputed for listings that receive a new score.
    """
    job = StreamJob(spark, "listing_blend", output, schedule)
    scores_ddl = SCHEMAS["listing_scores"].toDDL()
    scores_table = KeyedTable(
        spark, job.path("scores"), scores_ddl, ["listing_id", "model"]
    )
    blend_table = KeyedTable(spark, job.path("blend"), BLEND_SCHEMA, ["listing_id"])

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        scores_table.insert_new(
            deduplicate_scores(batch_df, "listing_id", CLASSES), batch_id
        )
        affected_df = scores_table.matching(
            scores_table.read_last_batch(), on=["listing_id"]
        )
        blend_table.upsert(average_models(affected_df, "listing_id", CLASSES), batch_id)

    job.for_each_batch(job.arrivals(location, "listing_scores"), process_batch)
    return blend_table.read()
