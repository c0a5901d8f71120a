"""A boosted model bundled with the preprocessing state needed to score new data."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from foldwright.models.boosted_trees import BoostedTrees
from foldwright.models.boosting import MISSING
from foldwright.models.store import ModelStore
from foldwright.operators.binning import Bins
from foldwright.operators.encoding import LabelCodes
from foldwright.operators.vectors import with_vector

MODEL_KIND = "coded_trees"


@dataclass(frozen=True)
class ModelBundle:
    """Boosted trees, their ordered ``predictors``, and the ``bins`` and ``codes`` encoding them."""

    trees: BoostedTrees
    predictors: tuple[str, ...]
    bins: Mapping[str, Bins]
    codes: LabelCodes

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add a prediction column using exactly the training columns; raise if any is missing.

        The prediction is null only if the training set was empty.
        """
        vector_df = with_vector(df, self.predictors, missing=MISSING, plain=True)
        if not self.trees.training_rows:
            return df.withColumn(output_col, lit(None).cast("double"))
        return self.trees.predict(vector_df, output_col).drop("vector")

    def save(self, store_path: str) -> int:
        """Save this bundle as a new version in the model store and return the version number."""
        spark = self.codes.dictionary.sparkSession
        metadata = {
            "predictors": self.predictors,
            "bin_edges": {name: bins.edges for name, bins in self.bins.items()},
            "coded_columns": self.codes.columns,
        }
        tables = {"codes": self.codes.dictionary}
        write_trees = partial(self.trees.save, spark)
        return ModelStore(spark, store_path, MODEL_KIND).add(
            metadata, tables, write_trees
        )

    @classmethod
    def load(
        cls, spark: SparkSession, store_path: str, version: int | None = None
    ) -> "ModelBundle":
        """Load a committed version from the model store, by default the latest."""
        model_version = ModelStore(spark, store_path, MODEL_KIND).open(version)
        metadata = model_version.description
        return cls(
            BoostedTrees.load(spark, model_version.path),
            tuple(metadata["predictors"]),
            {name: Bins(tuple(edges)) for name, edges in metadata["bin_edges"].items()},
            LabelCodes(tuple(metadata["coded_columns"]), model_version.table("codes")),
        )
