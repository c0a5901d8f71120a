"""Schema-based column selection, validation and transformation."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, when
from pyspark.sql.types import DoubleType, NumericType

from foldwright.functions.numeric import finite_or_null


def double_columns(frame: DataFrame) -> list[str]:
    """Return the names of the double-precision columns."""
    return [
        field.name for field in frame.schema if isinstance(field.dataType, DoubleType)
    ]


def numeric_columns(frame: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the numeric column names, omitting those in ``exclude`` (e.g. IDs and targets)."""
    return [
        field.name
        for field in frame.schema
        if isinstance(field.dataType, NumericType) and field.name not in exclude
    ]


def require_columns(frame: DataFrame, columns: Sequence[str]) -> None:
    """Raise a ``ValueError`` listing any required columns that are missing."""
    missing = [name for name in columns if name not in frame.columns]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")


def align_columns(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select exactly ``columns``, in order, so that scoring and training use the same columns."""
    require_columns(frame, columns)
    return frame.select(*columns)


def narrow_doubles(frame: DataFrame) -> DataFrame:
    """Downcast all double columns to float."""
    return frame.withColumns(
        {name: col(name).cast("float") for name in double_columns(frame)}
    )


def nullify_non_finite(frame: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in all double columns."""
    return frame.withColumns(
        {name: finite_or_null(name) for name in double_columns(frame)}
    )


def union_with_tag(frames: Mapping[str | int, DataFrame], tag_column: str) -> DataFrame:
    """Union DataFrames by name, with each one's key in ``tag_column``. Missing columns are null."""
    tagged = [frame.withColumn(tag_column, lit(key)) for key, frame in frames.items()]
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged)


def augment_with_swapped_pairs(
    frame: DataFrame, column_pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return each row plus a copy with every column pair swapped, flagged as ``mirrored``."""
    augmented_df = frame.withColumn("mirrored", explode(lit([False, True])))
    return augmented_df.withColumns(
        {
            column: when(col("mirrored"), col(other)).otherwise(col(column))
            for left, right in column_pairs
            for column, other in ((left, right), (right, left))
        }
    )
