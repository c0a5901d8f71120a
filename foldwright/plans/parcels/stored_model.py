"""Jobs that train and save the parcel model, then use it to score any set of parcels.

Grid edges and label encodings are saved with the model. Refitting them on other parcels would
assign different codes to the same location or city and silently corrupt the predictions.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from foldwright.models.boosting import Boosting
from foldwright.models.bundle import ModelBundle
from foldwright.models.store import resolve_model_path
from foldwright.operators.binning import Bins
from foldwright.operators.columns import align_columns
from foldwright.operators.encoding import LabelCodes
from foldwright.operators.joins import lookup_join
from foldwright.plans.parcels import model_tables as tables
from foldwright.plans.parcels.features import (
    CODED,
    fit_grid,
    with_derived_attributes,
    with_grid,
)
from foldwright.plans.parcels.inputs import read_parcels, read_sales
from foldwright.plans.parcels.jobs import (
    HOLDOUT_MODEL,
    HOLDOUT_PREDICTORS,
    fit_on_earlier_sales,
    publish_for_all_months,
)
from foldwright.runtime.runs import Run
from foldwright.runtime.sizing import with_reliable_size
from foldwright.runtime.workspace import materialize, scratch_path
from foldwright.sources.schemas import PARCEL_ATTRIBUTES
from foldwright.sources.tables import require_stored_columns

PREDICTORS = (*HOLDOUT_PREDICTORS, "grid_code", "city_code")

_INPUT_COLUMNS = ("parcelid", *PARCEL_ATTRIBUTES)


def _build_base_features(parcels: DataFrame, grid: Mapping[str, Bins]) -> DataFrame:
    return with_grid(
        with_derived_attributes(align_columns(parcels, _INPUT_COLUMNS)), grid
    )


def score_parcels(bundle: ModelBundle, parcels: DataFrame) -> DataFrame:
    """Compute each parcel's grid cell, codes and ``prediction`` from its attributes and the bundle.

    Coordinates outside the fitted range fall in the outermost cell. Unseen categories get a null
    code and are treated as missing.
    """
    scored = bundle.predict(
        bundle.codes.attach(_build_base_features(parcels, bundle.bins))
    )
    code_exprs = [f"int({name}_code) AS {name}_code" for name in CODED]
    return scored.selectExpr("parcelid", "grid", *code_exprs, "prediction")


def training_job(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    *,
    model: str | None = None,
    learner: Boosting = HOLDOUT_MODEL,
) -> DataFrame:
    """Fit encoders and boosted trees on the sold parcels and save them together.

    ``model`` is the store path (default ``OUTPUT/model``). Checkpoints are also written there so
    an interrupted run can resume. Returns the in-memory model's prediction for each sold parcel.
    """
    store_path = resolve_model_path(output, model)
    with Run(spark, "parcel_training", output) as run:
        require_stored_columns(spark, location, "parcels", _INPUT_COLUMNS)
        parcels = read_parcels(spark, location, run.store("parsed")).select(
            *_INPUT_COLUMNS
        )
        sales = read_sales(spark, location, run.store("parsed"))
        sold_ids = with_reliable_size(sales.select("parcelid").distinct())
        sold_parcels = materialize(
            lookup_join(parcels, sold_ids, ["parcelid"], "left_semi")
        )

        grid = fit_grid(sold_parcels)
        base_features = _build_base_features(sold_parcels, grid)
        codes = LabelCodes.fit(base_features, CODED)
        features = materialize(codes.attach(base_features))
        examples = tables.with_parcels(tables.without_outliers(sales), features)
        trees = fit_on_earlier_sales(
            run, examples, learner, PREDICTORS, f"{store_path}/progress"
        )

        bundle = ModelBundle(trees, PREDICTORS, grid, codes)
        run.report(model=store_path, version=bundle.save(store_path))
        return bundle.predict(features).select("parcelid", "prediction")


def scoring_job(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    *,
    model: str | None = None,
    version: int | None = None,
) -> DataFrame:
    """Predict each parcel's log error with a saved model, without reading sales or refitting."""
    bundle = ModelBundle.load(spark, resolve_model_path(output, model), version)
    with Run(spark, "parcel_scoring", output) as run:
        require_stored_columns(spark, location, "parcels", _INPUT_COLUMNS)
        parcels = read_parcels(spark, location, run.store("parsed"))
        scored = materialize(score_parcels(bundle, parcels))
        publish_for_all_months(run, scored)
        unseen_counts = scored.selectExpr(
            *[f"count_if({name}_code IS NULL) {name}" for name in CODED]
        )
        run.report(
            trees=bundle.trees.rounds, unfitted_values=unseen_counts.first().asDict()
        )
        return scored


def stored_model_job(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    *,
    learner: Boosting = HOLDOUT_MODEL,
) -> DataFrame:
    """Train and save the model, then reload it to score both sold and new parcels."""
    output = output or scratch_path(spark, "parcel-model")
    train_predictions = training_job(
        spark, location, output, learner=learner
    ).selectExpr("parcelid", "true AS sold", "prediction AS trained_prediction")
    joined = scoring_job(spark, location, output).join(
        train_predictions, "parcelid", "left"
    )
    return joined.selectExpr(
        "parcelid", "sold IS NULL AS is_new", "* EXCEPT (parcelid, sold)"
    )
