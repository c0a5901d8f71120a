"""Point lookups in Parquet files sorted by key, reading only a page or two per key."""

from collections.abc import Sequence

# Smaller pages mean fewer rows read per key, but more headers and index entries to store.
PAGE_ROWS = 128
PAGE_BYTES = 8 * PAGE_ROWS

# Parquet evaluates the full predicate against every file in a scan, so cap the keys per scan.
KEYS_PER_SCAN = 512

# Spark pushes down IN lists up to this size as equality filters. For longer lists, Parquet's page
# index would prune only on the minimum and maximum values.
_MAX_IN_LIST_VALUES = 10


def page_options(sort_column: str) -> dict[str, object]:
    """Return writer options for :func:`build_in_predicate` lookups on an integer sort column."""
    return {
        "parquet.page.row.count.limit": PAGE_ROWS,
        f"parquet.enable.dictionary#{sort_column}": False,
    }


def build_in_predicate(column: str, values: Sequence[int]) -> str:
    """Build a SQL equivalent of ``column IN (values)`` that supports Parquet page index pruning.

    ``values`` must be sorted in ascending order. The predicate is structured as a binary search, so
    each row needs only a few comparisons even for long lists.
    """
    if len(values) <= _MAX_IN_LIST_VALUES:
        return f"{column} IN ({', '.join(f'{value}L' for value in values)})"
    low = values[: len(values) // 2]
    high = values[len(values) // 2 :]
    in_low_range = f"{column} <= {low[-1]}L"
    in_high_range = f"{column} >= {high[0]}L"
    return f"({in_low_range} AND {build_in_predicate(column, low)} OR {in_high_range} AND {build_in_predicate(column, high)})"
