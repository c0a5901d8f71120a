"""Numeric functions that safely handle division by zero, NaN and infinities."""

import math
import sys
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    create_map,
    format_string,
    greatest,
    isnotnull,
    least,
    lit,
    nanvl,
    rint,
    signum,
    substring,
    try_divide,
    try_element_at,
    when,
)

from foldwright.functions.expressions import ColumnOrName, as_column


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinities with null (Spark orders NaN above infinity)."""
    value = as_column(value)
    return when(F.abs(value) < math.inf, value)


def nan_to_number(value: ColumnOrName) -> Column:
    """Replace null and NaN with 0, and clip infinities to the finite double range."""
    filled = coalesce(nanvl(value, lit(0.0)), lit(0.0))
    return greatest(least(filled, lit(sys.float_info.max)), lit(-sys.float_info.max))


def safe_divide(
    numerator: ColumnOrName, denominator: ColumnOrName, *, infinite: bool = False
) -> Column:
    """Divide two columns. ``x / 0`` is null, or signed infinity if ``infinite``; ``0 / 0`` is null."""
    quotient = try_divide(numerator, denominator)
    if not infinite:
        return quotient
    is_nonzero_over_zero = (as_column(denominator) == 0) & (as_column(numerator) != 0)
    return when(is_nonzero_over_zero, signum(numerator) * math.inf).otherwise(quotient)


def to_indicator(condition: Column) -> Column:
    """Cast a boolean condition to 1 or 0, preserving nulls."""
    return condition.cast("int")


def has_fraction(value: ColumnOrName) -> Column:
    """Check whether a number has a fractional part."""
    return rint(value) != as_column(value)


def leading_digits(value: ColumnOrName, num_digits: int) -> Column:
    """Return the leading decimal digits of a finite number's integer part, ignoring its sign."""
    magnitude = F.abs(value)
    integer_part = coalesce(
        magnitude.try_cast("bigint").cast("string"), format_string("%.0f", magnitude)
    )
    return when(
        isnotnull(magnitude), substring(integer_part, 1, num_digits).cast("int")
    )


def format_decimals(value: ColumnOrName, decimals: int) -> Column:
    """Format a number in fixed-point notation to ``decimals`` places; ids keep full precision."""
    value = as_column(value)
    exact = value.try_cast(f"decimal(38, {decimals})").cast("string")
    overflow_fallback = format_string(f"%.{decimals}f", value.cast("double"))
    return when(isnotnull(value), coalesce(exact, overflow_fallback))


def map_values(value: ColumnOrName, mapping: Mapping) -> Column:
    """Look up a value in a small literal mapping, returning null for missing keys."""
    entries = [lit(item) for entry in mapping.items() for item in entry]
    return try_element_at(create_map(*entries), value) if entries else lit(None)
