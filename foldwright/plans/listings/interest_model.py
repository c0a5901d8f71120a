"""The listing interest model and its fitted feature encoders.

The batch jobs fit some features on the listings being scored. Here all features are fitted on the
labelled listings and then frozen, so a listing's scores do not depend on the rest of its batch.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from foldwright.functions.dates import seconds_to_days
from foldwright.functions.expressions import alias_columns
from foldwright.models.boosted_trees import BoostedTrees
from foldwright.models.boosting import MISSING
from foldwright.models.store import ModelStore
from foldwright.operators.binning import Bins, grid_cell
from foldwright.operators.encoding import LabelCodes
from foldwright.operators.joins import lookup_join
from foldwright.operators.modes import NearestModes
from foldwright.operators.target_encoding import class_counts
from foldwright.operators.terms import with_term_counts
from foldwright.operators.vectors import with_vector
from foldwright.plans.listings import fitted_features as fitted
from foldwright.plans.listings import terms
from foldwright.plans.listings.encodings import CATEGORIES, MANAGER_SHARES
from foldwright.plans.listings.images import corrected_times
from foldwright.plans.listings.inputs import CLASSES, LABELS
from foldwright.plans.listings.model_tables import DENSE_FEATURES, described_listings
from foldwright.runtime.concurrency import run_concurrently
from foldwright.runtime.sizing import repartition_if_small
from foldwright.runtime.workspace import materialize

MODEL_KIND = "listing_interest"
NUMERIC_FEATURES = (
    *DENSE_FEATURES,
    *[f"{name}_code" for name in CATEGORIES],
    *MANAGER_SHARES,
)
SCORE_SCHEMA = (
    "listing_id BIGINT, model_version INT, manager_listings BIGINT,"
    " low DOUBLE, medium DOUBLE, high DOUBLE"
)

_FITS: fitted.Fits = {
    **fitted.CENTRE_FITS,
    **fitted.GRID_FITS,
    "longitude": fitted.BIN_FITS["longitude"],
    "price_t": fitted.BIN_FITS["train_price_t"],
}


def build_base_features(listings: DataFrame, images: DataFrame) -> DataFrame:
    """Materialize the encoder inputs: per-listing features, tag terms and categorical columns."""
    tagged = repartition_if_small(listings, "listing_id").withColumn(
        "tags", terms.tag_terms()
    )
    return described_listings(tagged, images, keep=["tags", *CATEGORIES])


def _with_grid(df: DataFrame, bins: Mapping[str, Bins]) -> DataFrame:
    axis_bins = [
        bins[f"grid_{axis}"].number(axis) for axis in ("longitude", "latitude")
    ]
    return df.withColumn("grid", grid_cell(*axis_bins))


@dataclass(frozen=True)
class ListingEncoders:
    """Fitted encoders that transform a listing's base features into a feature vector.

    Attributes:
        newest_image: the reference timestamp for computing image age.
        tags: the vocabulary of tag terms, whose counts follow ``numbers`` in the vector.
        medians: the median rent by bedroom count.
        rents: the most frequent rent by room counts, tag count and grid cell.
        managers: total and per-class counts of each manager's labelled listings.
    """

    bins: Mapping[str, Bins]
    newest_image: int | None
    tags: tuple[str, ...]
    medians: DataFrame
    rents: NearestModes
    codes: LabelCodes
    managers: DataFrame
    numbers: tuple[str, ...] = NUMERIC_FEATURES

    @classmethod
    def fit(cls, train: DataFrame, images: DataFrame) -> "ListingEncoders":
        """Fit the encoders on labelled listings from :func:`build_base_features`."""

        def fit_bins_and_rent_modes() -> tuple[dict[str, Bins], NearestModes]:
            bins = fitted.fit_bins(train, _FITS)
            return bins, NearestModes.fit(
                _with_grid(train, bins), fitted.PRICE_PROFILE, "price"
            )

        with_manager = train.filter("manager_id IS NOT NULL")
        manager_counts = class_counts(
            with_manager, ["manager_id"], "interest_level", MANAGER_SHARES
        )
        (bins, rent_modes), max_timestamp, tags, medians, codes = run_concurrently(
            train.sparkSession,
            fit_bins_and_rent_modes,
            lambda: corrected_times(images).agg(F.max("time_stamp")).first()[0],
            lambda: terms.fit_tag_vocabulary(train, "tags", "train"),
            lambda: materialize(fitted.bedroom_medians(train)),
            lambda: LabelCodes.fit(train, CATEGORIES),
        )
        return cls(
            bins, max_timestamp, tuple(tags), medians, rent_modes, codes, manager_counts
        )

    def with_features(self, base_features: DataFrame) -> DataFrame:
        """Add all features except the manager class shares, without reading labels.

        Out-of-range values fall in the outermost bin, images newer than any seen during fitting
        have a negative age, and unseen categories have a null code.
        """
        derived_columns = {
            **fitted.distance_columns(self.bins),
            **{
                f"{name}_bin": self.bins[name].number(name)
                for name in ("longitude", "price_t")
            },
            "img_days_passed": seconds_to_days(
                lit(self.newest_image) - col("time_stamp")
            ),
        }
        binned = _with_grid(base_features, self.bins).withColumns(derived_columns)
        encoded = self.rents.attach(
            self.codes.attach(binned), "exp_price", profiles=binned
        )
        return fitted.with_bedroom_value(
            encoded, self.medians, key_source=base_features
        )

    def with_manager_shares(self, df: DataFrame, key_source: DataFrame) -> DataFrame:
        """Add class shares over each manager's ``n_labelled`` listings; null for unseen managers.

        Use only for new listings: on training listings, these shares leak the row's own label.
        """
        with_counts = lookup_join(
            df, self.managers, ["manager_id"], key_source=key_source
        )
        shares = {name: col(name) / col("n_labelled") for name in MANAGER_SHARES}
        return with_counts.withColumns(shares)

    def with_vector(self, df: DataFrame) -> DataFrame:
        """Assemble the ``vector`` column. Requires all features, including the manager shares."""
        with_counts = with_term_counts(df, "tags", self.tags, "tag_counts")
        vector_columns = ["tag_counts"] if self.tags else []
        return with_vector(with_counts, self.numbers, vector_columns, missing=MISSING)


@dataclass(frozen=True)
class InterestModel:
    """A three-class boosted tree model and its encoders; ``version`` is set on load."""

    encoders: ListingEncoders
    trees: BoostedTrees
    version: int | None = None

    def score(self, listings: DataFrame, images: DataFrame) -> DataFrame:
        """Return one ``SCORE_SCHEMA`` row per listing; scores are uniform if trained on no labels."""
        base_features = build_base_features(listings, images)
        encoders = self.encoders
        features = encoders.with_manager_shares(
            encoders.with_features(base_features), base_features
        )
        return self.trees.predict(encoders.with_vector(features)).select(
            "listing_id",
            *alias_columns(
                model_version=lit(self.version).cast("int"),
                manager_listings="coalesce(n_labelled, 0)",
                **{name: f"prediction[{LABELS[name]}]" for name in CLASSES},
            ),
        )

    def save(self, spark: SparkSession, store_path: str) -> int:
        """Save this model as the store's latest version and return the version number."""
        encoders = self.encoders
        metadata = {
            "numbers": encoders.numbers,
            "tags": encoders.tags,
            "newest_image": encoders.newest_image,
            "bin_edges": {name: bins.edges for name, bins in encoders.bins.items()},
            "rent_profile": encoders.rents.profile,
            "coded_columns": encoders.codes.columns,
        }
        tables = {
            "medians": encoders.medians,
            "rents": encoders.rents.modes,
            "codes": encoders.codes.dictionary,
            "managers": encoders.managers,
        }
        write_trees = partial(self.trees.save, spark)
        return ModelStore(spark, store_path, MODEL_KIND).add(
            metadata, tables, write_trees
        )

    @classmethod
    def load(
        cls, spark: SparkSession, store_path: str, version: int | None = None
    ) -> "InterestModel":
        """Load a fully written model version from the store, defaulting to the latest."""
        artifact = ModelStore(spark, store_path, MODEL_KIND).open(version)
        metadata = artifact.description
        encoders = ListingEncoders(
            bins={
                name: Bins(tuple(edges))
                for name, edges in metadata["bin_edges"].items()
            },
            newest_image=metadata["newest_image"],
            tags=tuple(metadata["tags"]),
            medians=artifact.table("medians"),
            rents=NearestModes(
                tuple(metadata["rent_profile"]), artifact.table("rents")
            ),
            codes=LabelCodes(tuple(metadata["coded_columns"]), artifact.table("codes")),
            managers=artifact.table("managers"),
            numbers=tuple(metadata["numbers"]),
        )
        return cls(encoders, BoostedTrees.load(spark, artifact.path), artifact.number)
