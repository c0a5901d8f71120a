"""A boosted tree model stored as plain data, with single-pass scoring and JSON serialization."""

import json
from dataclasses import asdict, dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit

from foldwright.models.objectives import OBJECTIVES, Objective
from foldwright.models.trees import (
    Tree,
    extract_vector_columns,
    get_vector_indices_and_values,
)
from foldwright.runtime import filesystem


class TrainValidationErrors(NamedTuple):
    """The objective's error on the training and validation sets; None for an empty set."""

    training: float | None
    validation: float | None


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted model and its training history.

    Attributes:
        trees: the trees up to and including the best round.
        curve: the initial errors and those after each round, including rounds after the best.
        sampled: the number of rows sampled in each round, including rounds after the best.
    """

    objective: Objective
    start: float | list[float]
    rate: float
    training_rows: int
    validation_rows: int
    trees: tuple[Tree, ...] = ()
    curve: tuple[TrainValidationErrors, ...] = ()
    sampled: tuple[int, ...] = ()

    @property
    def rounds(self) -> int:
        """The number of trees."""
        return len(self.trees)

    @property
    def training_error(self) -> float | None:
        """The model's error on the training set."""
        return self.curve[self.rounds].training

    @property
    def validation_error(self) -> float | None:
        """The model's error on the validation set used for early stopping."""
        return self.curve[self.rounds].validation

    def curve_table(self, spark: SparkSession, metric: str) -> DataFrame:
        """Return training and validation set sizes and errors per ``round_no``, starting at 0.

        The result is empty if either set is empty.
        """
        sizes = self.training_rows, self.validation_rows
        rows = [
            (round_no, *sizes, n_sampled, *errors, round_no == self.rounds)
            for round_no, (errors, n_sampled) in enumerate(
                zip(self.curve, [None, *self.sampled])
            )
        ]
        return spark.createDataFrame(
            rows if all(sizes) else [],
            "round_no INT, n_train BIGINT, n_valid BIGINT, n_sampled BIGINT,"
            f" train_{metric} DOUBLE, valid_{metric} DOUBLE, is_best BOOLEAN",
        )

    def with_margin(self, df: DataFrame) -> DataFrame:
        """Add the objective's raw score as ``_margin``, computed from the ``vector`` column.

        The trees are serialized in the UDF closure. Their size is bounded by the estimator's
        number of rounds and maximum depth.
        """
        if self.trees:
            margin_udf = arrow_udf(
                lambda *arrays: self._margins(*arrays), "array<double>"
            )
            margins = margin_udf(*get_vector_indices_and_values(df))
        else:
            margins = lit(np.atleast_1d(self.start).tolist()).cast("array<double>")
        return df.withColumn(
            "_margin", margins if isinstance(self.start, list) else margins[0]
        )

    def predict(self, df: DataFrame, output_column: str = "prediction") -> DataFrame:
        """Add a prediction column computed from the ``vector`` column."""
        return (
            self.with_margin(df)
            .withColumn(output_column, self.objective.prediction())
            .drop("_margin")
        )

    def to_json(self) -> str:
        """Serialize the model to JSON that :meth:`from_json` can restore losslessly."""
        objective = {"kind": type(self.objective).__name__, **asdict(self.objective)}
        return json.dumps(
            vars(self) | {"objective": objective, "trees": [*map(vars, self.trees)]}
        )

    @classmethod
    def from_json(cls, text: str) -> "BoostedTrees":
        """Deserialize a model from the output of :meth:`to_json`."""
        fields = json.loads(text)
        parsed_fields = {
            "objective": OBJECTIVES[fields["objective"].pop("kind")](
                **fields["objective"]
            ),
            "trees": tuple(Tree(**tree) for tree in fields["trees"]),
            "curve": tuple(
                TrainValidationErrors(*errors) for errors in fields["curve"]
            ),
            "sampled": tuple(fields["sampled"]),
        }
        return cls(**fields | parsed_fields)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model as ``trees.json`` in the given directory."""
        filesystem.write_text(spark, f"{model_dir}/trees.json", self.to_json())

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "BoostedTrees":
        """Load a model from a directory written by :meth:`save`."""
        return cls.from_json(filesystem.read_text(spark, f"{model_dir}/trees.json"))

    def _margins(self, indices: pa.ListArray, values: pa.ListArray) -> pa.ListArray:
        split_features = sorted(
            {index for tree in self.trees for index in tree.features} - {None}
        )
        features = extract_vector_columns(indices, values, split_features)
        num_rows = len(values)
        margins = np.asfortranarray(np.tile(np.array(self.start, float), (num_rows, 1)))
        for tree in self.trees:
            margins = self.objective.moved(
                margins, tree.outputs(features, num_rows), self.rate
            )
        return pa.ListArray.from_arrays(
            np.arange(num_rows + 1) * margins.shape[1], margins.ravel()
        )
