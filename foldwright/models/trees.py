"""Decision trees represented as plain data for serialization and scoring."""

import json
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.wrapper import JavaEstimator
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, expr, unwrap_udt
from pyspark.sql.types import ArrayType

# Matches one node in a model's debug string, which lists nodes depth first at full precision.
_NODE_PATTERN = re.compile(
    r"If \(feature (\d+) (?:<= (\S+)|in \{(.*)\})\)|Predict: (\S+)"
)


@dataclass(frozen=True)
class Tree:
    """A decision tree stored as parallel lists in preorder, so a left child follows its parent.

    Attributes:
        features: index of the feature that each node splits on; None for a leaf.
        tests: split threshold or category list. Rows go left if <= the threshold or in the list.
        rights: index of each node's right child.
        values: mean target or class probabilities of each leaf.
    """

    features: list[int | None] = field(default_factory=list)
    tests: list[float | list[float] | None] = field(default_factory=list)
    rights: list[int | None] = field(default_factory=list)
    values: list[list[float] | None] = field(default_factory=list)

    def outputs(
        self, feature_columns: dict[int, np.ndarray], num_rows: int
    ) -> np.ndarray:
        """Return the leaf values for ``num_rows`` rows, given columns keyed by feature index.

        Each split is evaluated on the full column, which is faster than filtering rows per node.
        """
        index_type = np.min_scalar_type(len(self.features)).type

        def find_leaves(node: int) -> np.ndarray:
            if self.features[node] is None:
                return index_type(node)
            column = feature_columns[self.features[node]]
            split = self.tests[node]
            goes_left = (
                _isin_categories(column, split)
                if isinstance(split, list)
                else column <= split
            )
            right = find_leaves(self.rights[node])
            return right - goes_left.view(np.uint8) * (right - find_leaves(node + 1))

        values = np.array([leaf or self.values[-1] for leaf in self.values], float)
        return values.T.take(np.broadcast_to(find_leaves(0), num_rows), axis=1).T


def _isin_categories(values: np.ndarray, categories: Sequence[float]) -> np.ndarray:
    """Compute ``np.isin`` for category indices, using a lookup table instead of a sort."""
    lookup = np.full(int(max(categories, default=0)) + 1, np.nan)
    lookup[np.array(categories, int)] = categories
    with np.errstate(invalid="ignore"):
        return lookup.take(values.astype(np.intp), mode="clip") == values


def get_vector_struct(df: DataFrame) -> Column:
    """Return the ``vector`` column, a Spark ML vector or a plain array, as a vector struct."""
    if not isinstance(df.schema["vector"].dataType, ArrayType):
        return unwrap_udt("vector")
    null_indices = "CAST(NULL AS ARRAY<INT>) AS indices"
    return expr(
        f"struct(1Y AS type, int(NULL) AS size, {null_indices}, vector AS values)"
    )


def get_vector_indices_and_values(df: DataFrame) -> tuple[Column, Column]:
    """Return the ``indices`` and ``values`` of ``vector`` for :func:`extract_vector_columns`.

    Dense vectors get empty indices instead of null, because Spark takes quadratic time to write
    consecutive null lists to Arrow.
    """
    vector = get_vector_struct(df)
    indices = coalesce(vector["indices"], array())
    return indices.alias("indices"), vector["values"].alias("values")


def extract_vector_columns(
    indices: pa.ListArray, values: pa.ListArray, feature_indices: Sequence[int]
) -> dict[int, np.ndarray]:
    """Extract the columns at the ascending ``feature_indices``. Dense vectors have no ``indices``."""
    lengths = values.value_lengths().to_numpy()
    is_sparse = indices.value_lengths().fill_null(0).to_numpy() > 0
    if (
        len(values)
        and not is_sparse.any()
        and max(feature_indices, default=0) < lengths.min()
    ):
        flat_values, starts = np.asarray(values.flatten()), np.cumsum(lengths) - lengths
        return {index: flat_values.take(starts + index) for index in feature_indices}
    rows = np.repeat(np.arange(len(values)), lengths)
    positions = np.arange(len(rows)) - (np.cumsum(lengths) - lengths)[rows]
    positions[is_sparse[rows]] = indices.flatten().to_numpy()
    mask, flat_values = np.isin(positions, feature_indices), np.asarray(
        values.flatten()
    )
    columns = np.zeros((len(feature_indices), len(values)))
    columns[np.searchsorted(feature_indices, positions[mask]), rows[mask]] = (
        flat_values[mask]
    )
    return dict(zip(feature_indices, columns))


class TreeGrower:
    """Wraps a binned-block or Spark ML tree estimator for repeated fitting.

    Spark ML estimators and their models stay in the JVM, because syncing them with Python
    wrappers takes longer than a small fit.
    """

    def __init__(self, estimator):
        self._estimator = estimator
        self._in_jvm = (
            estimator._to_java() if isinstance(estimator, JavaEstimator) else None
        )

    def grow(self, dataset: RDD | DataFrame, seed: int):
        """Fit one tree."""
        if self._in_jvm is None:
            return self._estimator.fit(dataset, seed)
        model = self._in_jvm.setSeed(seed).fit(dataset._jdf)
        return FittedTree(model, isinstance(self._estimator, DecisionTreeClassifier))


class FittedTree:
    """A fitted Spark ML tree."""

    def __init__(self, java_model, has_classes: bool):
        self._model = java_model
        self._has_classes = has_classes

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the estimator's output column."""
        return DataFrame(self._model.transform(df._jdf), df.sparkSession)

    def as_data(self) -> Tree:
        """Convert the model to a serializable :class:`Tree`."""
        tree = Tree()
        node_matches = _NODE_PATTERN.finditer(self._model.toDebugString())
        self._copy(
            node_matches, self._model.rootNode() if self._has_classes else None, tree
        )
        return tree

    def _copy(self, node_matches: Iterator[re.Match], java_node, tree: Tree) -> None:
        feature, threshold, categories, prediction = next(node_matches).groups()
        node = len(tree.features)
        for entries in (tree.features, tree.tests, tree.rights, tree.values):
            entries.append(None)
        if prediction is None:
            tree.features[node] = int(feature)
            tree.tests[node] = (
                float(threshold) if threshold else json.loads(f"[{categories}]")
            )
            self._copy(node_matches, java_node and java_node.leftChild(), tree)
            tree.rights[node] = len(tree.features)
            self._copy(node_matches, java_node and java_node.rightChild(), tree)
        elif self._has_classes:
            # The debug string only includes a leaf's predicted class, not its probabilities.
            weights = json.loads(
                re.search(r"\[.*\]", java_node.impurityStats().toString())[0]
            )
            tree.values[node] = [weight / sum(weights) for weight in weights]
        else:
            tree.values[node] = [float(prediction)]
