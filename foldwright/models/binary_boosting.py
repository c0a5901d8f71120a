"""Gradient-boosted trees for binary (0/1) labels, trained for a fixed number of rounds.

Follows the same algorithm as Spark ML's ``GBTClassifier``, but trains on blocks of single-byte bin
indices instead of caching several objects per row.
"""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import batched

import numpy as np
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr, lit

from foldwright.models.boosted_trees import BoostedTrees
from foldwright.models.boosting import (
    MAX_TASK_ROWS,
    Boosting,
    RowSampler,
    repartition_by_key,
)
from foldwright.models.objectives import LogisticGradient
from foldwright.models.trees import FittedTree
from foldwright.runtime import filesystem

# Rows covered by a single RNG sequence. Above this, the sequence count grows as sqrt(row count).
SAMPLING_SEQUENCE_ROWS = 2_000


def _from_spark_ml(model: GBTClassificationModel) -> BoostedTrees:
    trees = tuple(
        FittedTree(tree._java_obj, has_classes=False).as_data() for tree in model.trees
    )
    for tree, weight in zip(trees, model.treeWeights):
        tree.values[:] = [leaf and [weight * leaf[0]] for leaf in tree.values]
    return BoostedTrees(LogisticGradient(), 0.0, 1.0, 0, 0, trees)


@dataclass(frozen=True)
class BinaryTrees:
    """A fitted binary classifier. If trained on empty input, it has no trees and predicts 0.5."""

    trees: BoostedTrees | None = None
    training_error: float | None = None

    @property
    def rounds(self) -> int:
        """The number of trees."""
        return self.trees.rounds if self.trees else 0

    def split_counts(self) -> Counter[int]:
        """Count the splits on each feature index across all trees."""
        trees = self.trees.trees if self.trees else ()
        return Counter(
            index for tree in trees for index in tree.features if index is not None
        )

    def predict(self, df: DataFrame, output_column: str = "prediction") -> DataFrame:
        """Add the probability of label 1, predicted from the ``vector`` column."""
        if self.trees is None:
            return df.withColumn(output_column, lit(0.5))
        return self.trees.predict(df, output_column)

    def save(self, model_dir: str) -> None:
        """Save the trees, if any, to a directory."""
        if self.trees is not None:
            self.trees.save(SparkSession.active(), model_dir)

    @classmethod
    def load(cls, model_dir: str, training_error: float | None = None) -> "BinaryTrees":
        """Load a model written by :meth:`save`, or a Spark ML model stored under ``trees``."""
        spark = SparkSession.active()
        if filesystem.exists(spark, f"{model_dir}/trees"):
            model = GBTClassificationModel.load(
                filesystem.literal_glob(f"{model_dir}/trees")
            )
            return cls(_from_spark_ml(model), training_error)
        return cls(BoostedTrees.load(spark, model_dir), training_error)


@dataclass(frozen=True)
class _SequenceSampler(RowSampler):
    """Sampler that reproduces ``GBTClassifier`` row subsampling, stored as one bit per round."""

    rounds: int

    def with_lots(self, df: DataFrame, num_rows: int) -> DataFrame:
        bit_exprs = [
            f"shiftleft(bigint(rand({self.seed + round_idx + 1}) < {self.share}D), {round_idx % 64})"
            for round_idx in range(max(1, self.rounds))
        ]
        bitmasks = array(*[expr(" | ".join(exprs)) for exprs in batched(bit_exprs, 64)])
        num_partitions = math.ceil(
            max(
                1,
                math.sqrt(num_rows / SAMPLING_SEQUENCE_ROWS),
                num_rows / MAX_TASK_ROWS,
            )
        )
        return repartition_by_key(df, num_partitions).withColumn("_lots", bitmasks)

    def drawn(self, bitmasks: np.ndarray, round_idx: int) -> np.ndarray:
        return (bitmasks[:, round_idx // 64] >> round_idx % 64) & 1 == 1


class _SequenceBoosting(Boosting):
    @property
    def draws(self) -> RowSampler:
        return _SequenceSampler(self.row_share, self.seed, self.rounds)


@dataclass(frozen=True)
class BinaryBoosting:
    """Binary boosting estimator and its hyperparameters. Features are not subsampled.

    Attributes:
        row_share: fraction of rows used to train each tree, resampled every round.
        bins: split candidates per feature; must be at least the largest categorical cardinality.
    """

    rounds: int
    rate: float
    depth: int
    row_share: float = 1.0
    leaf_rows: int = 50
    bins: int = 32
    seed: int = 0

    def fit(self, df: DataFrame, keys: Sequence[str], label: str) -> BinaryTrees:
        """Fit a model that predicts ``label`` from ``vector``. Rows are identified by ``keys``."""
        model = _SequenceBoosting(LogisticGradient(), **asdict(self)).fit(
            df, keys, label
        )
        return (
            BinaryTrees(model, model.training_error)
            if model.training_rows
            else BinaryTrees()
        )
