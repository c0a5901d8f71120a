"""Readers for JSON Lines and column-oriented JSON documents with explicit schemas."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, first, from_json, inline_outer
from pyspark.sql.types import MapType, StringType, StructField, StructType

from foldwright.functions.expressions import quoted
from foldwright.operators.joins import lookup_join
from foldwright.runtime.filesystem import literal_glob
from foldwright.runtime.sizing import repartition_by_size, with_reliable_size
from foldwright.runtime.workspace import materialize
from foldwright.sources.split_records import (
    RecordBoundaries,
    Framing,
    chunks_as_buffer,
    chunk_end_offsets,
    read_records,
)
from foldwright.sources.stored import list_files

WHOLE_DOCUMENT_SETTING = "spark.foldwright.wholeDocumentBytes"
WHOLE_DOCUMENT_BYTES = 16 * 2**20

MAX_DEPTH = 32

_ENTRY_BOUNDARY_STATE = 4


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON Lines files. The format is splittable, so files can be of any size."""
    return spark.read.json(literal_glob(path), schema, mode="FAILFAST")


class _JsonColumnFraming(Framing):
    """Framing that splits column-oriented JSON into segments of a single column's entries.

    The parser state is twice the nesting depth, plus 1 inside a string. A segment ends at the end
    of its column or at the last comma between two entries in a batch.
    """

    separator, states = ",", 2 * MAX_DEPTH

    _STEPS = np.array(
        [(byte in b"{[") - (byte in b"}]") for byte in range(256)], np.int8
    )

    def reader(self, chunks: pa.BinaryArray) -> Callable[[int], RecordBoundaries]:
        masked = (
            chunks_as_buffer(chunks)
            .to_pybytes()
            .replace(b"\\\\", b"__")
            .replace(b'\\"', b"__")
        )
        data = np.frombuffer(masked, np.uint8)
        ends = chunk_end_offsets(chunks)
        quotes = np.flatnonzero(data == ord('"'))
        brackets = np.flatnonzero(self._STEPS[data])
        parity_at_end, parity_at_bracket = (
            np.searchsorted(quotes, offsets) % 2 for offsets in (ends, brackets)
        )
        depth_deltas = [
            self._STEPS[data[brackets]] * (parity_at_bracket == parity)
            for parity in (0, 1)
        ]
        relative_depths = [
            np.append(0, np.cumsum(deltas))[np.searchsorted(brackets, ends)]
            for deltas in depth_deltas
        ]

        def find_boundaries(state: int) -> RecordBoundaries:
            depth, in_string = divmod(state, 2)
            end_states = 2 * (depth + relative_depths[in_string]) + (
                parity_at_end ^ in_string
            )
            is_boundary = (end_states == 0) | (end_states == 2)
            is_boundary[np.flatnonzero(end_states == _ENTRY_BOUNDARY_STATE)[-1:]] = True
            is_invalid = (
                state == self.states - 1
                or end_states.min() < 0
                or end_states[-1] >= self.states
            )
            return RecordBoundaries(
                ends[is_boundary],
                end_states[is_boundary],
                self.states - 1 if is_invalid else int(end_states[-1]),
            )

        return find_boundaries

    def fault(
        self, state: int, record_count: int, last_is_truncated: bool
    ) -> str | None:
        return f"is cut short, unbalanced or nested {MAX_DEPTH} deep" if state else None


def _read_chunks_as_documents(spark: SparkSession, path: str) -> DataFrame:
    """Return each segment wrapped as a single-column JSON ``document``, with its ``file`` ID."""
    name_expr = r"""regexp_extract(text, r'\A[\s{]*+("(?:[^"\\]++|\\.)*+")', 1)"""
    segments = materialize(
        read_records(spark, [path], _JsonColumnFraming()).selectExpr(
            *("file", "record_no", "state_before", "state_after"),
            "string(substring(data, 1, length(data) - 1)) AS text",
            f"if(state_before < {_ENTRY_BOUNDARY_STATE}, {name_expr}, NULL) AS name",
        )
    )
    column_starts = (
        segments.filter("name IS NOT NULL")
        .groupBy("file")
        .agg(expr("collect_list(struct(record_no AS start, name)) AS columns"))
    )
    current_column_expr = (
        "array_max(filter(columns, column -> column.start <= record_no)).name"
    )
    prefix_expr = f"CASE state_before WHEN 0 THEN '' WHEN 2 THEN '{{' ELSE '{{' || {current_column_expr} || ':{{' END"
    return lookup_join(
        segments, with_reliable_size(column_starts), ["file"]
    ).selectExpr(
        "file",
        f"{prefix_expr} || text || repeat('}}', int(state_after DIV 2)) AS document",
    )


def read_json_columns(
    spark: SparkSession, path: str, schema: StructType, *, in_pieces: bool = False
) -> DataFrame:
    """Read ``{column: {row label: value}}`` documents of any size, one per file.

    Values are aligned by row label within each document. Missing columns and labels yield null.
    Documents up to ``spark.foldwright.wholeDocumentBytes`` are parsed whole, without a shuffle. If
    any is larger, or ``in_pieces`` is set, all are split at entry boundaries and read in parallel,
    and the cells are shuffled to reassemble the rows.
    """
    document_schema = StructType(
        [
            StructField(field.name, MapType(StringType(), field.dataType))
            for field in schema
        ]
    )
    zipped_expr, field_paths = _zip_by_label(schema.names)
    fields = [col(f"record{field_path}") for field_path in field_paths]
    max_bytes = int(spark.conf.get(WHOLE_DOCUMENT_SETTING, str(WHOLE_DOCUMENT_BYTES)))
    if (
        not in_pieces
        and list_files(spark, [path]).filter(col("length") > max_bytes).isEmpty()
    ):
        documents = spark.read.json(
            literal_glob(path), document_schema, mode="FAILFAST", multiLine=True
        )
        rows = documents.selectExpr(f"explode(map_values({zipped_expr})) AS record")
        return rows.select(*fields).toDF(*schema.names)

    parsed = from_json("document", document_schema, {"mode": "FAILFAST"})
    cells = (
        _read_chunks_as_documents(spark, path)
        .select(col("file").alias("_file"), inline_outer(array(parsed)))
        .selectExpr("_file", f"explode({zipped_expr}) AS (_label, record)")
    )
    return (
        repartition_by_size(cells, ["_file", "_label"])
        .groupBy("_file", "_label")
        .agg(*[first(field, ignorenulls=True) for field in fields])
        .drop("_file", "_label")
        .toDF(*schema.names)
    )


def _zip_by_label(columns: Sequence[str]) -> tuple[str, list[str]]:
    """Return SQL for a map from row label to nested struct, and each column's path in the struct.

    The column maps are zipped recursively in halves, so each value is copied only log(columns) times.
    """
    if len(columns) == 1:
        return f"coalesce({quoted(columns[0])}, map())", [""]
    middle = len(columns) // 2
    head, head_paths = _zip_by_label(columns[:middle])
    tail, tail_paths = _zip_by_label(columns[middle:])
    zipped_expr = (
        f"map_zip_with({head}, {tail}, (k, a, b) -> named_struct('head', a, 'tail', b))"
    )
    return zipped_expr, [f".head{path}" for path in head_paths] + [
        f".tail{path}" for path in tail_paths
    ]
