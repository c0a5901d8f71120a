"""Jobs that train and save the interest model, then use it to score new listings."""

from dataclasses import replace
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from foldwright.functions.hashing import portable_fold
from foldwright.models.boosting import Boosting
from foldwright.models.store import resolve_model_path
from foldwright.operators.splits import fit_random_split
from foldwright.operators.target_encoding import with_class_shares
from foldwright.plans.listings.encodings import FOLDS, MANAGER_SHARES
from foldwright.plans.listings.inputs import CLASSES, read_images, read_listings
from foldwright.plans.listings.interest_model import (
    InterestModel,
    ListingEncoders,
    build_base_features,
)
from foldwright.plans.listings.jobs import INTEREST_MODEL
from foldwright.runtime.runs import Run
from foldwright.runtime.workspace import materialize, scratch_path
from foldwright.sources.csv_files import write_csv
from foldwright.sources.schemas import SCHEMAS, drop_fields
from foldwright.sources.tables import require_stored_columns

# Scoring evaluates every tree for each batch, so use fewer rounds and a higher learning rate.
SERVING_MODEL = replace(INTEREST_MODEL, rounds=400, rate=0.1, patience=20)

_SCORING_COLUMNS = drop_fields(SCHEMAS["listings"], "interest_level").names


def _build_training_examples(train: DataFrame, encoders: ListingEncoders) -> DataFrame:
    """Build labelled feature vectors with out-of-fold manager class shares."""
    fold = portable_fold("listing_id", FOLDS).alias("fold")
    labels = train.select("listing_id", "manager_id", "interest_level", fold)
    shares = with_class_shares(
        labels, "manager_id", "interest_level", "fold", MANAGER_SHARES
    )
    oof_shares = shares.select("listing_id", *MANAGER_SHARES)
    features = encoders.with_features(train).join(oof_shares, "listing_id")
    return materialize(
        encoders.with_vector(features).select("listing_id", "label", "vector")
    )


def training_job(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    *,
    model: str | None = None,
    learner: Boosting = SERVING_MODEL,
) -> DataFrame:
    """Fit encoders and three-class boosted trees on the labelled listings and save them together.

    The number of trees is selected on a 20% holdout, then the model is refitted on all labelled
    listings. ``model`` is the store path (default ``OUTPUT/model``). Checkpoints are also written
    there so an interrupted run can resume. Returns a one-row summary of the new version.
    """
    store_path = resolve_model_path(output, model)
    with Run(spark, "listing_training", output) as run:
        require_stored_columns(spark, location, "listings", SCHEMAS["listings"].names)
        images = read_images(spark, location)
        train = build_base_features(read_listings(spark, location, "train"), images)
        encoders = ListingEncoders.fit(train, images)

        examples = _build_training_examples(train, encoders)
        split = fit_random_split(examples, "listing_id", Fraction(4, 5), learner.seed)
        (holdout_model,), trees = learner.fit_and_refit(
            [(examples, split == "valid")],
            examples,
            ["listing_id"],
            "label",
            f"{store_path}/progress",
        )
        metrics = {
            "version": InterestModel(encoders, trees).save(spark, store_path),
            "n_examples": trees.training_rows,
            "n_trees": trees.rounds,
            "held_out_log_loss": holdout_model.validation_error,
        }
        run.report(model=store_path, **metrics, log_loss_by_round=holdout_model.curve)
        schema = "version INT, n_examples BIGINT, n_trees INT, held_out_log_loss DOUBLE"
        return spark.createDataFrame([metrics], schema)


def scoring_job(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    *,
    model: str | None = None,
    version: int | None = None,
) -> DataFrame:
    """Predict interest for unlabelled listings with a saved model, without refitting.

    Prior correction is skipped because it would make the probabilities depend on the batch. The
    report counts listings with unseen managers; a high count means the model needs retraining.
    """
    saved_model = InterestModel.load(spark, resolve_model_path(output, model), version)
    with Run(spark, "listing_scoring", output) as run:
        require_stored_columns(spark, location, "listings", _SCORING_COLUMNS)
        listings = read_listings(spark, location, "test")
        scored = materialize(saved_model.score(listings, read_images(spark, location)))
        write_csv(scored.select("listing_id", *CLASSES), run.path("interest.csv"))
        count_exprs = (
            "count(*) AS listings",
            "count_if(manager_listings = 0) AS of_unknown_managers",
        )
        run.report(
            version=saved_model.version,
            **scored.selectExpr(*count_exprs).first().asDict(),
        )
        return scored


def stored_model_job(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    *,
    learner: Boosting = SERVING_MODEL,
) -> DataFrame:
    """Train and save the interest model, then reload it to score the unlabelled listings."""
    output = output or scratch_path(spark, "listing-model")
    training_job(spark, location, output, learner=learner)
    return scoring_job(spark, location, output)
