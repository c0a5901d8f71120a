"""Parallel record parsing for large files where a separator does not always end a record.

Spark's text reader breaks a file into chunks at a separator and assigns each task a split. However,
a line break may be quoted, a comma may be inside a list, and a space may be a byte of a binary
number. The meaning of a separator depends on a small parser *state* determined by all preceding
bytes, so files are read in three steps:

1. Scan each split from every possible start state, recording the resulting end state and the
   number of records that end in the split.
2. Chain these summaries in file order, one row per split, to resolve each split's actual start
   state, first record number and byte offset.
3. Rescan each split and extract its records locally. Only the fragments of the few records that
   cross a split boundary are shuffled.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, concat, lit, xxhash64

from foldwright.functions.expressions import alias_columns
from foldwright.runtime.filesystem import literal_glob
from foldwright.runtime.workspace import materialize, pin_file_splits

_SPLIT_SUMMARY_SCHEMA = (
    "file long, split long, file_bytes long, bytes long,"
    " exits array<long>, records array<long>, closed array<boolean>"
)
_SPLIT_START_SCHEMA = (
    "file long, split long, state long, record_no long, byte_offset long, opens boolean,"
    " shared boolean, fault string"
)
_FRAGMENT_SCHEMA = (
    "file long, record_no long, byte_offset long, data binary, state_before long, state_after long,"
    " has_start boolean, has_end boolean"
)

# The text reader strips the byte order mark, and a separator is appended to a file's last chunk.
_BOM_BYTES = 3


class RecordBoundaries(NamedTuple):
    """Record end offsets in a batch of chunks, the state after each record, and the final state."""

    ends: np.ndarray
    states: np.ndarray
    exit: int


class Framing(ABC):
    """Record framing for a format: a one-byte separator and parser states 0 to ``states - 1``."""

    separator: str
    states: int
    first_state = 0

    @abstractmethod
    def reader(self, chunks: pa.BinaryArray) -> Callable[[int], RecordBoundaries]:
        """Return a function that finds the record boundaries in ``chunks`` from any start state.

        The chunks are consecutive and each ends with the separator.
        """

    @abstractmethod
    def fault(
        self, state: int, record_count: int, last_is_truncated: bool
    ) -> str | None:
        """Return an error message if a file's final state or record count is invalid, else None.

        ``last_is_truncated`` means the last record ends with an appended separator that is not in
        the file.
        """


def chunk_end_offsets(chunks: pa.BinaryArray) -> np.ndarray:
    """Return the exclusive end offset of each chunk."""
    offsets = np.frombuffer(
        chunks.buffers()[1], np.int32, len(chunks) + 1, 4 * chunks.offset
    )
    return offsets[1:].astype(np.int64) - offsets[0]


def chunks_as_buffer(chunks: pa.BinaryArray) -> pa.Buffer:
    """Return a zero-copy view of the bytes of all chunks."""
    offsets = np.frombuffer(
        chunks.buffers()[1], np.int32, len(chunks) + 1, 4 * chunks.offset
    )
    return chunks.buffers()[2][offsets[0] : offsets[-1]]


def _iter_splits(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, Iterator[pa.BinaryArray]]]:
    """Yield each split's metadata columns and an iterator over its batches of chunks."""

    def iter_slices() -> Iterator[tuple[dict, pa.BinaryArray]]:
        for batch in filter(len, batches):
            file = batch["file"].to_numpy()
            split = batch["split"].to_numpy()
            split_starts = (
                np.flatnonzero((file[1:] != file[:-1]) | (split[1:] != split[:-1])) + 1
            )
            for start, end in pairwise([0, *split_starts, len(batch)]):
                (metadata,) = batch.drop_columns("piece").slice(start, 1).to_pylist()
                yield metadata, batch["piece"][start:end].cast(pa.binary())

    for metadata, group in groupby(iter_slices(), itemgetter(0)):
        yield metadata, map(itemgetter(1), group)


def _summarize_splits(
    batches: Iterator[pa.RecordBatch], framing: Framing
) -> Iterator[pa.RecordBatch]:
    for split, chunk_batches in _iter_splits(batches):
        states = np.arange(framing.states)
        record_counts = 0
        total_bytes = 0
        for chunks in chunk_batches:
            find_boundaries, batch_bytes = framing.reader(chunks), len(
                chunks_as_buffer(chunks)
            )
            unique_states, inverse = np.unique(states, return_inverse=True)
            transitions = [
                (
                    boundaries.exit,
                    len(boundaries.ends),
                    batch_bytes in boundaries.ends[-1:],
                )
                for boundaries in map(find_boundaries, unique_states.tolist())
            ]
            states, batch_counts, at_boundary = np.array(transitions, np.int64)[
                inverse
            ].T
            record_counts = record_counts + batch_counts
            total_bytes = total_bytes + batch_bytes
        summary = {
            "bytes": total_bytes,
            "exits": states,
            "records": record_counts,
            "closed": at_boundary == 1,
        }
        yield pa.RecordBatch.from_pylist([split | summary])


def _resolve_split_starts(summaries: pa.Table, framing: Framing) -> pa.Table:
    """Resolve each split's start state, record number and byte offset from one file's summaries.

    A split is marked ``shared`` if a record crosses either of its boundaries.
    """
    summaries = summaries.sort_by("split")
    unread_bytes = (
        summaries["file_bytes"][0].as_py() - summaries["bytes"].to_numpy().sum()
    )
    offset = _BOM_BYTES if unread_bytes in (_BOM_BYTES - 1, _BOM_BYTES) else 0
    state, record_count, at_boundary, rows = framing.first_state, 0, True, []
    for i in range(len(summaries)):
        row = {name: summaries[name][i].as_py() for name in ("file", "split")}
        row |= {
            "state": state,
            "record_no": record_count,
            "byte_offset": offset,
            "opens": at_boundary,
        }
        transition = [
            summaries[name][i][state].as_py() for name in ("exits", "records", "closed")
        ]
        state, records_in_split, at_boundary = transition
        record_count = record_count + records_in_split
        offset = offset + summaries["bytes"][i].as_py()
        rows.append(row | {"shared": not (row["opens"] and at_boundary)})
    errors = [
        framing.fault(state, record_count, at_boundary and unread_bytes == -1)
    ] * len(rows)
    return pa.Table.from_pylist(rows).append_column(
        "fault", pa.array(errors, pa.string())
    )


def _extract_fragments(
    batches: Iterator[pa.RecordBatch], framing: Framing
) -> Iterator[pa.RecordBatch]:
    """Yield each split's record fragments. The first may lack its start and the last its end."""
    for split, chunk_batches in _iter_splits(batches):
        record_no, offset, has_start = (
            split["record_no"],
            split["byte_offset"],
            split["opens"],
        )
        state = state_before = split["state"]

        def build_batch(
            data: bytes, ends: np.ndarray, states: np.ndarray, has_end: bool
        ):
            bounds = np.append(0, ends)
            indices = np.arange(len(ends))
            buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
            columns = {
                "file": np.full(len(indices), split["file"]),
                "record_no": record_no + indices,
                "byte_offset": offset + bounds[:-1],
                "data": pa.Array.from_buffers(pa.binary(), len(indices), buffers),
                "state_before": np.append(state_before, states[:-1]),
                "state_after": states,
                "has_start": has_start | (indices > 0),
                "has_end": np.full(len(indices), has_end),
            }
            return pa.record_batch(columns)

        pending = bytearray()
        for chunks in chunk_batches:
            ends, states, state = framing.reader(chunks)(state)
            ends = ends + len(pending)
            pending += chunks_as_buffer(chunks)
            if len(ends):
                yield build_batch(bytes(pending), ends, states, has_end=True)
                record_no, offset, state_before = (
                    record_no + len(ends),
                    offset + ends[-1],
                    states[-1],
                )
                pending, has_start = pending[ends[-1] :], True
        if pending:
            yield build_batch(
                bytes(pending), np.array([len(pending)]), np.array([state]), False
            )


def _reassemble_records(fragments: DataFrame) -> DataFrame:
    """Reassemble records that span splits, dropping any bytes after a file's last record."""
    sorted_fragments_expr = (
        "sort_array(collect_list(struct(byte_offset, data, state_before, state_after)))"
    )
    return (
        fragments.filter("NOT (has_start AND has_end)")
        .groupBy("file", "record_no")
        .agg(*alias_columns(parts=sorted_fragments_expr, is_whole="max(has_end)"))
        .filter("is_whole")
        .selectExpr(
            "file",
            "record_no",
            "parts[0].byte_offset AS byte_offset",
            "aggregate(parts.data, X'', (head, part) -> concat(head, part)) AS data",
            "parts[0].state_before AS state_before",
            "element_at(parts, -1).state_after AS state_after",
        )
    )


def read_records(
    spark: SparkSession, paths: Sequence[str], framing: Framing
) -> DataFrame:
    """Read every record from the files at or under ``paths`` into a binary ``data`` column.

    ``file`` is a numeric file ID. ``record_no`` is zero-based and ``byte_offset`` is relative to the
    start of the uncompressed file. ``state_before`` and ``state_after`` are the parser states from
    ``framing``. A file that fails its validation raises ValueError before any record is returned.
    """
    text_df = spark.read.text(
        [literal_glob(path) for path in paths], lineSep=framing.separator
    )
    columns = alias_columns(
        file="xxhash64(_metadata.file_path)",
        split="_metadata.file_block_start",
        file_bytes="_metadata.file_size",
        piece=concat("value", lit(framing.separator)).cast("binary"),
    )
    chunks = pin_file_splits(text_df.select(*columns))
    summaries = chunks.mapInArrow(
        partial(_summarize_splits, framing=framing), _SPLIT_SUMMARY_SCHEMA
    )
    split_starts = materialize(
        summaries.groupBy("file").applyInArrow(
            lambda group: _resolve_split_starts(group, framing), _SPLIT_START_SCHEMA
        )
    )
    if invalid_split := split_starts.filter("fault IS NOT NULL").first():
        files = text_df.select("_metadata.file_path")
        (path,) = files.filter(xxhash64("file_path") == invalid_split.file).first()
        raise ValueError(f"{path} {invalid_split.fault}")

    def read_fragments(splits: DataFrame) -> DataFrame:
        # Broadcast because a shuffle would lose the chunk order. There is only one row per split,
        # and the driver already holds the list of splits.
        joined_df = chunks.join(
            broadcast(splits.drop("shared", "fault")), ["file", "split"]
        )
        return joined_df.mapInArrow(
            partial(_extract_fragments, framing=framing), _FRAGMENT_SCHEMA
        )

    complete_records = (
        read_fragments(split_starts)
        .filter("has_start AND has_end")
        .drop("has_start", "has_end")
    )
    shared_splits = split_starts.filter("shared")
    return (
        complete_records
        if shared_splits.isEmpty()
        else complete_records.union(
            materialize(_reassemble_records(read_fragments(shared_splits)))
        )
    )
