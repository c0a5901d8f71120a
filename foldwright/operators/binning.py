"""Right-closed binning: a value on an edge falls in the lower bin.

Spark ML's discretizers are not a substitute, as they are left-closed, approximate and drop
duplicate edges. Fitting returns a small set of edges, which are applied as a column expression.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    char,
    col,
    concat,
    expr,
    inline,
    lit,
    struct,
    when,
)

from foldwright.functions.expressions import (
    ColumnOrName,
    double_literal,
    alias_columns,
    quoted,
)
from foldwright.functions.numeric import finite_or_null
from foldwright.operators.quantiles import quantile_neighbours


@dataclass(frozen=True)
class Bins:
    """Ascending bin edges from the fitted minimum to the maximum; empty if there were no values."""

    edges: tuple[float, ...]

    def number(self, column: str) -> Column:
        """Return the zero-based bin index: the number of inner edges strictly below the value."""
        if not self.edges:
            return lit(None).cast("int")
        upper_bounds = [*self.edges[1:-1], math.inf]
        cases = [
            f"WHEN {quoted(column)} <= {double_literal(bound)} THEN {index}"
            for index, bound in enumerate(upper_bounds)
        ]
        return expr(f"CASE {' '.join(cases)} END")

    def number_if_covered(self, column: str, was_fitted: Column) -> Column:
        """Return the bin index, or null for a new value outside ``(first edge, last edge]``.

        ``was_fitted`` flags the rows used to fit the edges, which are always assigned a bin.
        """
        if not self.edges:
            return self.number(column)
        value = col(column)
        in_range = (value > self.edges[0]) & (value <= self.edges[-1])
        return when(was_fitted | in_range, self.number(column))

    def without_repeats(self) -> "Bins":
        """Return bins with deduplicated edges, so that no bin index is skipped."""
        return Bins(tuple(sorted(set(self.edges))))

    @property
    def middle(self) -> float | None:
        """The middle edge, which is the median for an even number of quantile bins."""
        return self.edges[len(self.edges) // 2] if self.edges else None


def _interpolate_edge(lower: float, upper: float, fraction: Fraction) -> float:
    """Interpolate exactly, then round down so every double is binned as by the exact edge."""
    exact = Fraction(lower) + (Fraction(upper) - Fraction(lower)) * fraction
    nearest = float(exact)
    return nearest if nearest <= exact else math.nextafter(nearest, -math.inf)


def fit_quantile_bins(
    df: DataFrame, bin_specs: Mapping[str, tuple[ColumnOrName, int]]
) -> dict[str, Bins]:
    """Fit multiple sets of exact quantile bins in a single pass over the DataFrame.

    Each spec is a column and a number of bins. Only finite values are used, so rows can be
    excluded from a spec by setting their value to null.
    """
    spec_structs = [
        struct(
            *alias_columns(
                fit=str(index),
                parts=str(num_bins),
                value=finite_or_null(column).cast("double"),
            )
        )
        for index, (column, num_bins) in enumerate(bin_specs.values())
    ]
    values_df = df.select(inline(array(*spec_structs)))
    rows = quantile_neighbours(values_df, ["fit", "parts"], "value", "parts").collect()
    edges_by_spec = [[] for _ in bin_specs]
    for row in sorted(rows, key=lambda row: row.edge_no):
        edges_by_spec[row.fit].append(
            _interpolate_edge(row.below, row.above, Fraction(row.remainder, row.parts))
        )
    return {name: Bins(tuple(edges)) for name, edges in zip(bin_specs, edges_by_spec)}


def equal_width_bins(
    min_value: float | None, max_value: float | None, num_bins: int
) -> Bins:
    """Create equal-width bins between ``min_value`` and ``max_value``."""
    if min_value is None or max_value is None:
        return Bins(())
    inner_edges = [
        min_value + index * (max_value - min_value) / num_bins
        for index in range(1, num_bins)
    ]
    return Bins((min_value, *inner_edges, max_value))


def fit_equal_width_bins(df: DataFrame, column: str, num_bins: int) -> Bins:
    """Fit equal-width bins over the range of a column's finite values."""
    value = finite_or_null(column)
    return equal_width_bins(*df.agg(F.min(value), F.max(value)).first(), num_bins)


def grid_cell(first_bin: Column, second_bin: Column) -> Column:
    """Encode two bin indices as a two-letter label (0 is ``a``); null if either is null."""
    return concat(char(first_bin + ord("a")), char(second_bin + ord("a")))
