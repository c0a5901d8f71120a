"""Feature vector assembly for Spark ML estimators."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    expr,
    isnull,
    transform,
    unwrap_udt,
    when,
    zeroifnull,
)

from foldwright.functions.expressions import double_literal, quoted
from foldwright.operators.columns import require_columns
from foldwright.operators.joins import lookup_join
from foldwright.operators.ordering import with_positions
from foldwright.runtime.workspace import materialize


@dataclass(frozen=True)
class CategoryIndex:
    """Encodes a column as a categorical feature with ``size`` values for Spark ML tree models.

    Each value seen during fitting has a unique index. Null and unseen values map to index 0.
    """

    column: str
    size: int
    dictionary: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame, column: str) -> "CategoryIndex":
        """Index the distinct non-null values of ``column`` in ``train_df``."""
        numbered_df = with_positions(
            train_df.select(column).dropna().distinct(), [column]
        )
        dictionary = materialize(
            numbered_df.select(column, expr("position + 1D").alias("_index"))
        )
        return cls(column, dictionary.count() + 1, dictionary)

    @property
    def name(self) -> str:
        """The name of the index column."""
        return f"{self.column}_index"

    def attach(self, df: DataFrame) -> DataFrame:
        """Add the index column to ``df``."""
        index = as_category(zeroifnull("_index"), self.name, self.size)
        return lookup_join(df, self.dictionary, [self.column]).select(
            *df.columns, index
        )


def with_category_index(
    df: DataFrame, train_df: DataFrame, column: str
) -> tuple[DataFrame, int]:
    """Return ``df`` with a ``<column>_index`` fitted on ``train_df``, and the index size."""
    index = CategoryIndex.fit(train_df, column)
    return index.attach(df), index.size


def as_category(index: Column, name: str, size: int) -> Column:
    """Alias an index from 0 to ``size - 1`` and mark it as categorical for Spark ML."""
    return index.alias(
        name, metadata={"ml_attr": {"type": "nominal", "num_vals": size}}
    )


def with_vector(
    df: DataFrame,
    numeric_cols: Sequence[str],
    encoded_cols: Sequence[str] = (),
    *,
    missing: float = 0.0,
    output_col: str = "vector",
    plain: bool = False,
) -> DataFrame:
    """Assemble ``numeric_cols`` and then ``encoded_cols`` into a vector, sparse if that is smaller.

    Null, NaN and infinite numeric values are replaced with ``missing``. The ``encoded_cols``
    (vectors or category indexes) are included unchanged and keep their metadata.

    With ``plain``, the output is an array of doubles, which is cheaper to build and transfer.
    Boosted trees accept it, but Spark ML does not, and ``encoded_cols`` must be category indexes.
    """
    require_columns(df, [*numeric_cols, *encoded_cols])
    temp_cols = [f"_slot{index}" for index in range(len(numeric_cols))]
    impute_exprs = [
        f"if(abs({value}) < double('inf'), {value}, {double_literal(missing)}) AS {temp_col}"
        for temp_col, value in zip(
            temp_cols, [f"double({quoted(column)})" for column in numeric_cols]
        )
    ]
    imputed_df = df.selectExpr("*", *impute_exprs)
    if plain:
        nominal_attrs = [
            {
                "idx": index,
                "num_vals": df.schema[column].metadata["ml_attr"]["num_vals"],
            }
            for index, column in enumerate(encoded_cols, len(temp_cols))
        ]
        array = F.array(*temp_cols, *map(quoted, encoded_cols)).cast("array<double>")
        features = array.alias(
            output_col, metadata={"ml_attr": {"attrs": {"nominal": nominal_attrs}}}
        )
        return imputed_df.select("*", features).drop(*temp_cols)
    assembler = VectorAssembler(
        inputCols=[*temp_cols, *encoded_cols], outputCol=output_col
    )
    return assembler.transform(imputed_df).drop(*temp_cols)


def nonzero_entries(vector_col: str) -> tuple[Column, Column]:
    """Return the ascending indices and the values of a vector's non-zero entries."""
    vector_struct = unwrap_udt(vector_col)
    indices = vector_struct["indices"]
    values = vector_struct["values"]
    dense_indices = transform(values, lambda value, index: when(value != 0, index))
    dense_values = F.filter(values, lambda value: value != 0)
    return (
        coalesce(indices, array_compact(dense_indices)),
        when(isnull(indices), dense_values).otherwise(values),
    )
