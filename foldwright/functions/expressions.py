"""Helpers for writing column logic as Spark SQL expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Escape and backtick-quote a column name for use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def double_literal(value: float | None) -> str:
    """Format a value as a SQL DOUBLE expression without losing precision."""
    return (
        "CAST(NULL AS DOUBLE)"
        if value is None
        else f"CAST('{float(value)!r}' AS DOUBLE)"
    )


def alias_columns(**expressions: Column | str) -> list[Column]:
    """Alias each Column or SQL expression to its keyword name, for ``select`` and ``agg``."""
    return [
        (
            expr(f"{value} AS {quoted(name)}")
            if isinstance(value, str)
            else value.alias(name)
        )
        for name, value in expressions.items()
    ]
