"""Reorder classifier, bundled with the feature order and category indexes used in training."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from foldwright.models.binary_boosting import BinaryBoosting, BinaryTrees
from foldwright.models.boosting import MISSING
from foldwright.models.store import ModelStore
from foldwright.operators.columns import numeric_columns, require_columns
from foldwright.operators.vectors import CategoryIndex, with_vector

MODEL_KIND = "basket_reorder"
CATEGORICAL_COLUMNS = ("aisle_id", "department_id")
CANDIDATE_KEY = ("order_id", "product_id")


@dataclass(frozen=True)
class ReorderModel:
    """Boosted trees over numeric (``numbers``) then categorical (``categories``) features.

    ``version`` is set when the model is loaded from a store.
    """

    numbers: tuple[str, ...]
    categories: tuple[CategoryIndex, ...]
    trees: BinaryTrees = BinaryTrees()
    version: int | None = None

    @classmethod
    def fit(cls, examples: DataFrame, learner: BinaryBoosting) -> "ReorderModel":
        """Train a classifier to predict ``label`` from all candidate features."""
        numeric_cols = numeric_columns(
            examples, exclude=[*CANDIDATE_KEY, *CATEGORICAL_COLUMNS, "label"]
        )
        categories = tuple(
            CategoryIndex.fit(examples, name) for name in CATEGORICAL_COLUMNS
        )
        untrained = cls(tuple(numeric_cols), categories)
        learner = replace(
            learner, bins=max(learner.bins, *[index.size for index in categories])
        )
        trees = learner.fit(untrained._with_vector(examples), CANDIDATE_KEY, "label")
        return replace(untrained, trees=trees)

    @property
    def features(self) -> list[str]:
        """Feature names in vector order."""
        return [*self.numbers, *[index.column for index in self.categories]]

    def score(self, candidates: DataFrame) -> DataFrame:
        """Return each candidate's key and ``prediction``; raise if a feature column is missing.

        Aisles and departments not seen during training are treated as unknown.
        """
        scored = self.trees.predict(self._with_vector(candidates))
        return scored.select(*CANDIDATE_KEY, "prediction")

    def save(self, spark: SparkSession, store_path: str) -> int:
        """Save the model as the store's latest version and return the version number."""
        metadata = {
            "numbers": self.numbers,
            "category_sizes": {index.column: index.size for index in self.categories},
            "rounds": self.trees.rounds,
            "training_log_loss": self.trees.training_error,
        }
        tables = {index.column: index.dictionary for index in self.categories}
        return ModelStore(spark, store_path, MODEL_KIND).add(
            metadata, tables, self.trees.save
        )

    @classmethod
    def load(
        cls, spark: SparkSession, store_path: str, version: int | None = None
    ) -> "ReorderModel":
        """Load a fully written model version from the store, defaulting to the latest."""
        stored = ModelStore(spark, store_path, MODEL_KIND).open(version)
        metadata = stored.description
        sizes = metadata["category_sizes"].items()
        categories = tuple(
            CategoryIndex(name, size, stored.table(name)) for name, size in sizes
        )
        model = cls(tuple(metadata["numbers"]), categories, version=stored.number)
        if not metadata["rounds"]:
            return model
        return replace(
            model, trees=BinaryTrees.load(stored.path, metadata["training_log_loss"])
        )

    def _with_vector(self, candidates: DataFrame) -> DataFrame:
        require_columns(candidates, self.features)
        for index in self.categories:
            candidates = index.attach(candidates)
        index_cols = [index.name for index in self.categories]
        return with_vector(
            candidates, self.numbers, index_cols, missing=MISSING, plain=True
        )
