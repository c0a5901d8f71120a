"""Helpers to split texts into blocks and pack NumPy arrays into binary columns for cheap shuffles."""

from collections.abc import Iterator
from itertools import count
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldwright.llm.texts import iter_row_slices

# Bit widths of the row index within a block and of the block index within a partition.
ROW_BITS = 15
_BLOCK_BITS = 22

# Spark reads thousands of rows at once, so only the row group size limits a batch of packed arrays.
SMALL_ROW_GROUPS = {"parquet.block.size": str(16 * 2**20)}


def iter_blocks(
    batches: Iterator[pa.RecordBatch], text_column: str, target_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield a partition's rows in blocks of about ``target_bytes`` of text, each with a unique id.

    Block boundaries may change when a task is rerun, so everything that references the block ids
    must be materialized as a single table before it is used.
    """
    block_ids = count(TaskContext.get().partitionId() << _BLOCK_BITS)
    for batch in batches:
        for batch_slice in map(
            batch.__getitem__, iter_row_slices(batch[text_column], target_bytes)
        ):
            for offset in range(0, len(batch_slice), 2**ROW_BITS):
                yield next(block_ids), batch_slice.slice(offset, 2**ROW_BITS)


def packed(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack values into an Arrow binary array, with one element per pair of consecutive offsets."""
    byte_offsets = (np.asarray(offsets) * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)


def unpacked(
    binary_array: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack an Arrow binary array into values and offsets; the inverse of :func:`packed`."""
    values = np.frombuffer(b"".join(binary_array.to_numpy()), dtype)
    sizes = pc.binary_length(binary_array).to_numpy() // values.itemsize
    return values, np.concatenate([[0], np.cumsum(sizes)])


def arrow_schema(columns: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(columns))


def build_record_batch(schema: pa.Schema, **columns: Any) -> pa.RecordBatch:
    """Build a record batch from the given columns, filling missing schema fields with nulls."""
    num_rows = len(next(iter(columns.values())))
    arrays = [
        (
            pa.array(columns[field.name], field.type)
            if field.name in columns
            else pa.nulls(num_rows, field.type)
        )
        for field in schema
    ]
    return pa.record_batch(arrays, schema)
