"""CSV readers and writers with explicit schemas. Input paths may be files or directories."""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    from_csv,
    inline_outer,
    lit,
    lower,
    raise_error,
    regexp_replace,
    struct,
    to_csv,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from foldwright.functions.expressions import alias_columns, quoted
from foldwright.functions.numeric import format_decimals
from foldwright.runtime.filesystem import literal_glob
from foldwright.sources.split_records import (
    RecordBoundaries,
    Framing,
    chunk_end_offsets,
    read_records,
)

# RFC 4180: quotes inside a quoted field are doubled; backslashes and spaces are literal.
DIALECT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Non-finite values as written by numpy and pandas. Java's NaN and Infinity are also accepted.
NON_FINITE_OPTIONS = {"nanValue": "nan", "positiveInf": "inf", "negativeInf": "-inf"}

# If unset, charToEscapeQuoteEscaping defaults to NUL, which strips NULs from quoted fields.
_PARSER_OPTIONS = {
    **DIALECT,
    **NON_FINITE_OPTIONS,
    "mode": "FAILFAST",
    "charToEscapeQuoteEscaping": '"',
}


def _reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.options(**_PARSER_OPTIONS, header=True)


class _CsvFraming(Framing):
    """Find record boundaries by tracking whether lines start outside (0) or inside (1) quotes.

    Blank lines are not records. A quote only opens a quoted field at the start of that field,
    so one in an unquoted value, as in ``5" nail``, is treated as a literal.
    """

    separator, states = "\n", 2

    _QUOTED = r'(?:[^"]|"")*'
    _CLOSED = rf'{_QUOTED}"(?:[^,"][^,]*)?,'
    _OPENS = rf'(?:"{_CLOSED}|(?:[^,"][^,]*)?,)*"{_QUOTED}'
    _ENDS_INSIDE = (rf"\A{_OPENS}\z", rf"\A(?:{_QUOTED}|{_CLOSED}{_OPENS})\z")

    def reader(self, lines: pa.BinaryArray) -> Callable[[int], RecordBoundaries]:
        from_outside, from_inside = (
            np.asarray(pc.match_substring_regex(lines, pattern))
            for pattern in self._ENDS_INSIDE
        )
        # Each line preserves the quote state, toggles it, or resets it to a fixed value.
        toggles = np.cumsum(from_outside & ~from_inside)
        reset_indexes = np.where(from_outside == from_inside, np.arange(len(lines)), -1)
        last_reset = np.maximum.accumulate(reset_indexes)
        is_blank = np.asarray(pc.is_in(lines, pa.array([b"\n", b"\r\n"])))

        def find_boundaries(state: int) -> RecordBoundaries:
            in_quotes = (
                toggles
                + np.where(
                    last_reset < 0,
                    state,
                    from_outside[last_reset] + toggles[last_reset],
                )
            ) % 2
            end_offsets = chunk_end_offsets(lines)[(in_quotes == 0) & ~is_blank]
            return RecordBoundaries(
                end_offsets, np.zeros_like(end_offsets), int(in_quotes[-1])
            )

        return find_boundaries

    def fault(
        self, state: int, num_records: int, last_is_truncated: bool
    ) -> str | None:
        return "ends inside a quoted field" if state else None


def _parse_record(schema: StructType) -> Column:
    """Parse the ``data`` column into a struct. Setting ``lineSep`` to LF preserves quoted CRs."""
    record = regexp_replace(col("data").cast("string"), r"\A[\r\n]+|\r?\n\z", "")
    options = {name: str(value) for name, value in _PARSER_OPTIONS.items()} | {
        "lineSep": "\n"
    }
    return from_csv(record, schema.toDDL(), options)


def read_csv_records(
    spark: SparkSession, path: str, schema: StructType, *, header: bool = True
) -> DataFrame:
    """Read fields by position, adding a 1-based ``record_no`` and the ``byte_offset`` in the file.

    Quoted fields may contain line breaks and are preserved verbatim for any line ending. Large
    files are still read in parallel. Malformed records fail the read.
    """
    leading_newlines = r"length(regexp_extract(string(data), '\\A[\r\n]*', 0))"
    records = read_records(spark, [path], _CsvFraming()).where(
        f"record_no >= {int(header)}"
    )
    position_cols = alias_columns(
        record_no=f"record_no + {int(not header)}",
        byte_offset=f"byte_offset + {leading_newlines}",
    )
    return records.select(*position_cols, inline_outer(array(_parse_record(schema))))


def read_csv_by_position(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    header: bool = True,
    multiline: bool = False,
) -> DataFrame:
    """Read fields in schema order, ignoring header names. Malformed records fail the read.

    ``multiline`` allows line breaks in quoted fields but adds a pass to find record boundaries.
    """
    if not multiline:
        return _reader(spark).csv(literal_glob(path), schema, header=header)
    records = read_records(spark, [path], _CsvFraming()).where(
        f"record_no >= {int(header)}"
    )
    return records.select(inline_outer(array(_parse_record(schema))))


def match_header(
    header: Sequence[str],
    schema: StructType,
    aliases: Mapping[str, str] | None,
    source: object,
) -> tuple[StructType, list[Column]]:
    """Return the file schema implied by ``header`` and the projection mapping it to ``schema``."""
    header_to_col = {name.lower(): name for name in schema.names}
    header_to_col.update(
        {alias.lower(): name for name, alias in (aliases or {}).items()}
    )
    col_to_header = {
        header_to_col[name.lower()]: name
        for name in header
        if name.lower() in header_to_col
    }
    missing_cols = [name for name in schema.names if name not in col_to_header]
    if missing_cols:
        raise ValueError(f"{source} lacks the columns {missing_cols}")

    data_types = {col_to_header[field.name]: field.dataType for field in schema}
    layout = StructType(
        [StructField(name, data_types.get(name, StringType())) for name in header]
    )
    return layout, [
        col(quoted(col_to_header[name])).alias(name) for name in schema.names
    ]


def read_csv_in_layout(
    spark: SparkSession, paths: Sequence[str], layout: StructType
) -> DataFrame:
    """Read single-line records, validating each file's header against the ``layout`` schema."""
    return _reader(spark).csv(
        [literal_glob(path) for path in paths], layout, enforceSchema=False
    )


def _read_multiline(
    spark: SparkSession, paths: Sequence[str], layout: StructType
) -> DataFrame:
    actual = _parse_record(
        StructType([StructField(name, StringType()) for name in layout.names])
    )
    expected = struct(*map(lit, layout.names))
    header_matches = lower(to_csv(actual)) == lower(to_csv(expected))
    error = raise_error(
        concat(lit("a CSV header differs: "), col("data").cast("string"))
    )
    is_data = (
        when(col("record_no") > 0, True).when(header_matches, False).otherwise(error)
    )
    records = read_records(spark, paths, _CsvFraming()).where(is_data)
    return records.select(inline_outer(array(_parse_record(layout))))


def read_csv_by_name(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: StructType,
    *,
    aliases: Mapping[str, str] | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read the schema's columns by header name. Malformed records fail the read.

    Header matching is case-insensitive, and ``aliases`` maps columns to alternative header
    names. Other columns are not parsed. All files must have the same header. See
    :func:`read_csv_by_position` for ``multiline``.
    """
    paths = [path] if isinstance(path, str) else path
    header = (
        _reader(spark).csv([literal_glob(input_path) for input_path in paths]).columns
    )
    layout, columns = match_header(header, schema, aliases, paths)
    read_fn = _read_multiline if multiline else read_csv_in_layout
    return read_fn(spark, paths, layout).select(*columns)


def read_csv_checked(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read fields by position and flag records that violate the schema.

    A record is malformed if it has the wrong number of fields, an empty field or a type
    mismatch. ``raw_text`` and ``file`` are populated for malformed records and null otherwise.
    """
    layout = StructType([*schema, StructField("raw_text", StringType())])
    records = _reader(spark).csv(
        literal_glob(path),
        layout,
        mode="PERMISSIVE",
        columnNameOfCorruptRecord="raw_text",
    )
    has_null = expr(" OR ".join(f"{quoted(name)} IS NULL" for name in schema.names))
    raw_text = coalesce("raw_text", when(has_null, to_csv(struct(*schema.names))))
    source_file = when(raw_text.isNotNull(), col("_metadata.file_path"))
    return records.withColumns({"raw_text": raw_text, "file": source_file})


def write_csv(df: DataFrame, path: str, *, decimals: int | None = None) -> None:
    """Write CSV files with headers to a new directory, optionally with fixed-precision floats."""
    if decimals is not None:
        float_cols = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
        df = df.withColumns(
            {name: format_decimals(quoted(name), decimals) for name in float_cols}
        )
    df.write.options(**DIALECT, header=True).csv(path)


def write_matrix(
    df: DataFrame, first_col: str, array_col: str, path: str, decimals: int = 5
) -> None:
    """Write headerless numeric CSV rows: ``first_col``, then the elements of ``array_col``."""
    values = transform(array_col, lambda x: format_decimals(x, decimals))
    df.select(concat_ws(",", format_decimals(first_col, decimals), values)).write.text(
        path
    )
