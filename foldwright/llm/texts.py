"""Word splitting, hashing and batching utilities shared by the operators' tasks."""

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    format_string,
    lit,
    make_valid_utf8,
    regexp_count,
    regexp_substr,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Matches the same words as ``bytes.split()`` and Arrow's ``ascii_split_whitespace``.
WORD = r"[^\x20\x09-\x0D]+"

# Bounds task memory, since intermediate arrays use tens of bytes per byte of text.
SLICE_BYTES = 2 * 2**20


def word_count(text: Column) -> Column:
    """Return the number of words, or 0 for null."""
    return coalesce(regexp_count(text, lit(WORD)), lit(0)).cast("bigint")


def first_words(text: Column, count: Column) -> Column:
    """Truncate the text after ``count`` words, or return null if it has fewer."""
    return regexp_substr(
        text, format_string(rf"\A(?:[\x20\x09-\x0D]*+{WORD}+){{%d}}+", count)
    )


def to_utf8_bytes(text: Column) -> Column:
    """Cast the text to UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def to_valid_utf8(text: Column) -> Column:
    """Replace invalid UTF-8 sequences with U+FFFD, treating null as empty."""
    return make_valid_utf8(coalesce(text, lit("")))


def batched_udf(
    function: Callable[..., Any], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``function`` per row, for work vectorised within one text."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_to_batch(*columns: pa.Array) -> pa.Array:
        results = [function(*(value.as_py() for value in row)) for row in zip(*columns)]
        return pa.array(results, arrow_type)

    return arrow_udf(apply_to_batch, spark_type)


def iter_row_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of up to ``max_bytes`` of text, not counting their last row."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    slice_ids = (np.cumsum(sizes) - sizes) // max_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def number_lists(lists: pa.ListArray) -> list[list[int]]:
    """Convert numeric lists to Python, much faster than ``to_pylist``. Nulls become empty lists."""
    values = lists.flatten().to_numpy().tolist()
    ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy()).tolist()
    return [values[start:end] for start, end in zip([0, *ends], ends)]


def dictionary_encode_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the dictionary of distinct words, each word's index in it, and per-text offsets.

    The offsets array has ``len(texts) + 1`` entries. Texts must not be null.
    """
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = tokens.offsets.to_numpy()
    # Drop the empty tokens produced by leading or trailing whitespace.
    empty_indices = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
    return (
        encoded.dictionary,
        np.delete(codes, empty_indices),
        offsets - np.searchsorted(empty_indices, offsets),
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash each unsigned 64-bit integer with SplitMix64, a well-mixed bijection."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def sliding_uint64_windows(data: bytes) -> np.ndarray:
    """Return the 8-byte window at each offset as a little-endian uint64, zero-padded at the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=1)


def ranks_within_groups(group_sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based rank within consecutive groups of the given sizes."""
    return np.arange(group_sizes.sum()) - np.repeat(
        np.cumsum(group_sizes) - group_sizes, group_sizes
    )
