"""Helpers for passing input rows through an operator and identifying them by key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from foldwright.functions.expressions import alias_columns, quoted

# The columns produced by :func:`row_key`, in sort order.
ROW_KEY_COLUMNS = ("rank", "mark")

NULL_RANK = 2**63 - 1

# Bloom filter size in 64-bit words, which also caps its row count when broadcast.
BLOOM_FILTER_WORDS = 2**20


def column(name: str) -> Column:
    """Return the column with this literal name, even if it contains dots."""
    return col(quoted(name))


def row_key(id_column: str, *content_columns: str) -> dict[str, Column]:
    """Build key columns that sort by id, nulls last, and distinguish rows that share an id.

    ``rank`` is the id and ``mark`` is a hash of the content columns. Rows with the same key are
    treated as duplicates.
    """
    hash_inputs = [
        expr
        for name in content_columns
        for expr in (column(name).isNull(), column(name))
    ]
    return {
        "rank": coalesce(column(id_column).cast("bigint"), lit(NULL_RANK)),
        "mark": xxhash64(*hash_inputs),
    }


def join_rows_by_key(targets: DataFrame, rows: DataFrame) -> DataFrame:
    """Deduplicate ``rows`` by key and join them to the materialized, uniquely keyed ``targets``.

    A fixed-size Bloom filter drops most non-matching rows, and duplicates are collapsed, before the
    shuffle. A very large number of target keys only raises the filter's false positive rate.
    """
    word_index = pmod(xxhash64(*ROW_KEY_COLUMNS), lit(BLOOM_FILTER_WORDS)).alias(
        "_word"
    )
    bitmask = F.expr(
        "shiftleft(1L, int(mark & 63)) | shiftleft(1L, int(shiftright(mark, 6) & 63))"
    )
    bloom_filter = targets.groupBy(word_index).agg(bit_or(bitmask).alias("_bits"))
    probed = rows.select("*", word_index).join(broadcast(bloom_filter), "_word")
    candidates = probed.filter(col("_bits").bitwiseAND(bitmask) == bitmask).drop(
        "_word", "_bits"
    )
    return candidates.dropDuplicates(list(ROW_KEY_COLUMNS)).join(
        targets, list(ROW_KEY_COLUMNS)
    )


def wrap_rows(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Wrap each row in a ``row`` struct, so temporary columns can be added without name clashes."""
    return df.select(struct("*").alias("row"), *alias_columns(**temp_columns))


def unwrap_rows(df: DataFrame, results: dict[str, Column] | None = None) -> DataFrame:
    """Restore the rows wrapped by :func:`wrap_rows`, replacing or appending ``results`` columns."""
    row = col("row")
    pending = {
        name.lower(): value.alias(name) for name, value in (results or {}).items()
    }
    row_columns = [
        pending.pop(name.lower(), row[name].alias(name))
        for name in df.schema["row"].dataType.names
    ]
    return df.select(*row_columns, *pending.values())


def uniform(*values: Column | str) -> Column:
    """Return a deterministic pseudorandom number in [0, 1) by hashing the given values."""
    return shiftrightunsigned(xxhash64(*values), 11) / float(2**53)
