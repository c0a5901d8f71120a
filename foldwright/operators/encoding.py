"""Categorical encoders for columns of any cardinality.

The dictionaries for all columns are built in one aggregation and stay distributed. Values are
matched exactly, and null is treated as its own category.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from foldwright.functions.expressions import alias_columns, quoted
from foldwright.operators.joins import lookup_join
from foldwright.operators.ordering import with_positions
from foldwright.runtime.workspace import materialize


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    *aggregates: Column,
    also_by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate by each column separately in one pass; ``_column`` holds that column's index."""
    cases = " ".join(
        f"WHEN grouping({quoted(name)}) = 0 THEN {index}"
        for index, name in enumerate(columns)
    )
    grouped = df.groupingSets(
        [[name, *also_by] for name in columns], *columns, *also_by
    )
    return grouped.agg(*alias_columns(_column=f"CASE {cases} END"), *aggregates)


def join_encodings(
    df: DataFrame,
    dictionary: DataFrame,
    value_expr: str,
    output_names: Mapping[str, str],
    also_by: Sequence[str] = (),
) -> DataFrame:
    """Join ``value_expr`` from an :func:`aggregate_per_column` result for each input column.

    ``output_names`` maps each input column to the name of its encoded column.
    """
    encoded_df = df
    for index, (column, name) in enumerate(output_names.items()):
        keys = [column, *also_by]
        lookup_df = dictionary.filter(f"_column = {index}").select(
            *keys, *alias_columns(**{name: value_expr})
        )
        encoded_df = lookup_join(
            encoded_df, lookup_df, keys, match_nulls=True, key_source=df
        )
    return encoded_df


@dataclass(frozen=True)
class LabelCodes:
    """Label encoder that maps each column's distinct values to their sort position, nulls first."""

    columns: tuple[str, ...]
    dictionary: DataFrame

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "LabelCodes":
        """Fit label codes for all distinct values in ``columns``."""
        dictionary = with_positions(
            aggregate_per_column(df, columns), columns, groups=["_column"]
        )
        return cls(tuple(columns), materialize(dictionary))

    def attach(self, df: DataFrame) -> DataFrame:
        """Add ``<column>_code``, which is null for values not seen during fitting."""
        output_names = {column: f"{column}_code" for column in self.columns}
        return join_encodings(df, self.dictionary, "position", output_names)


def with_label_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Label-encode each column as ``<column>_code``, in sorted value order with nulls first."""
    return LabelCodes.fit(df, columns).attach(df)


def with_count_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count-encode each column as ``<column>_count``, the number of rows with the same value."""
    dictionary = aggregate_per_column(df, columns, *alias_columns(_rows="count(*)"))
    output_names = {column: f"{column}_count" for column in columns}
    return join_encodings(df, materialize(dictionary), "_rows", output_names)
