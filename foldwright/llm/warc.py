"""Read and write WARC archives, including segmented and revisit records.

A large record may be stored as a first segment plus continuation records, across any files and in
any order. The reader groups segments by the first segment's record ID, sorts them by segment
number, and validates the numbering and total length. HTTP chunked encoding is decoded only after
reassembly, because chunks can span segment boundaries. Unsegmented records are never shuffled.

All I/O uses Spark's built-in readers and output committers, so archives can be stored on any file
system that Spark supports and task retries do not produce duplicate files.
"""

import re
import zlib
from base64 import b32encode
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    isnull,
    length,
    lit,
    make_valid_utf8,
    sha1,
    size,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from foldwright.functions.expressions import alias_columns
from foldwright.llm.rows import wrap_rows, column, unwrap_rows
from foldwright.llm.texts import (
    SLICE_BYTES,
    batched_udf,
    iter_row_slices,
    to_utf8_bytes,
)
from foldwright.llm.warc_format import (
    MAGIC,
    Record,
    encode_chunked,
    format_header,
    format_record,
    http_payload,
    scan_records,
    parse_int64,
)
from foldwright.operators.joins import lookup_join
from foldwright.runtime import filesystem
from foldwright.runtime.workspace import materialize

# Standard WARC profile for a revisit whose payload is identical to that of the referenced record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_UNSAFE_IN_URL = re.compile(r"[\s\x00-\x1f\x7f]")

# Mappings from reader column names to WARC header fields.
_TEXT_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
    "refers_to": "warc-refers-to",
    "declared_digest": "warc-payload-digest",
}
_NUMBER_FIELDS = {
    "page_id": "page-id",
    "number": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}
_HEADER_COLUMNS = (*_TEXT_FIELDS, "page_id")
_RAW_RECORD_SCHEMA = pa.schema(
    {
        **dict.fromkeys((*_TEXT_FIELDS, "origin", "problem"), pa.string()),
        **dict.fromkeys(_NUMBER_FIELDS, pa.int64()),
        "block": pa.binary(),
    }
)
_DECODED_RECORD_SCHEMA = pa.schema(
    [
        *map(_RAW_RECORD_SCHEMA.field, (*_HEADER_COLUMNS, "problem")),
        ("payload", pa.binary()),
    ]
)


@dataclass(frozen=True)
class ArchiveLayout:
    """Options that control how pages are stored in archives.

    Attributes:
        revisit_bytes: minimum size at which identical payloads are deduplicated.
        chunk_bytes: chunk size for HTTP chunked transfer encoding.
        segment_bytes: maximum segment size; larger blocks are split into segments.
        pages_per_file: maximum number of pages per archive file.
    """

    revisit_bytes: int = 1000
    chunk_bytes: int = 4096
    segment_bytes: int = 8192
    pages_per_file: int = 50_000


def _record_id(
    page_id: int | None, url: str | None, digest: str, segment: int = 1
) -> str:
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, repr((page_id, url, digest, segment)))}>"


def _escape_header_url(url: str | None) -> str | None:
    return url and _UNSAFE_IN_URL.sub(lambda match: quote(match[0]), url)


def _build_page_records(
    page: dict, layout: ArchiveLayout, date: str
) -> Iterator[bytes]:
    make_id = partial(_record_id, page["id"], page["url"], page["digest"])
    common = {"WARC-Date": date, "WARC-Target-URI": _escape_header_url(page["url"])}
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_id(),
        **common,
        "WARC-Payload-Digest": f"sha1:{b32encode(bytes.fromhex(page['digest'])).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["id"],
    }
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Transfer-Encoding": "chunked",
    }
    block = format_header("HTTP/1.1 200 OK", http_fields)
    if original := page["original"]:
        revisit_fields = {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                original["id"], original["url"], page["digest"]
            ),
            "WARC-Refers-To-Target-URI": _escape_header_url(original["url"]),
            "WARC-Refers-To-Date": date,
        }
        yield format_record(fields | revisit_fields, block)
        return

    block += encode_chunked(page["payload"], layout.chunk_bytes)
    offsets = range(0, len(block), layout.segment_bytes)
    origin_id = fields["WARC-Record-ID"]
    for segment, offset in enumerate(offsets, 1):
        if segment > 1:
            fields = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": make_id(segment),
                **common,
            }
            fields["WARC-Segment-Origin-ID"] = origin_id
            fields["WARC-Segment-Total-Length"] = (
                len(block) if segment == len(offsets) else None
            )
        fields["WARC-Segment-Number"] = segment if len(offsets) > 1 else None
        yield format_record(fields, block[offset : offset + layout.segment_bytes])


def _compress_records(records: Iterator[bytes]) -> bytes:
    """Compress each record as a separate gzip member and strip the output's final zero byte.

    The text writer restores that byte as the line separator. A gzip member ends with the high byte
    of its uncompressed size, which is zero below 16 MiB. If it is nonzero, an empty member is
    appended to provide the zero byte.
    """
    compress = partial(zlib.compress, level=1, wbits=31)
    members = b"".join(map(compress, records))
    return (members + compress(b"") if members[-1] else members)[:-1]


def _lines(batches: Iterator[pa.RecordBatch], layout: ArchiveLayout, date: str):
    for batch in batches:
        for row_slice in iter_row_slices(batch["payload"]):
            pages = batch[row_slice].to_pylist()
            lines = [
                _compress_records(_build_page_records(page, layout, date))
                for page in pages
            ]
            yield pa.record_batch({"line": lines})


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    *,
    layout: ArchiveLayout = ArchiveLayout(),
    captured: datetime | None = None,
) -> None:
    """Write one record per row to ``.warc.gz`` files in a new directory.

    The payload is the full HTML encoded as UTF-8, or empty for null. Identical payloads of at least
    ``layout.revisit_bytes`` are deduplicated: the row with the largest ID (then URL; nulls sort
    lowest) becomes the response record and the others become revisit records. Duplicate rows are
    all written and share one record ID. The ID is stored in the ``Page-ID`` extension field. A null
    ID or URL is omitted from the header, and whitespace in a URL is percent-encoded. Other columns
    are ignored. An empty DataFrame produces no records.
    """
    date = f"{(captured or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    payloads_df = pages_df.select(
        *alias_columns(id=column(id_column), url=make_valid_utf8(column(url_column))),
        to_utf8_bytes(column(html_column)).alias("payload"),
    ).withColumn("digest", sha1("payload"))
    originals_df = materialize(
        payloads_df.where(length("payload") >= layout.revisit_bytes)
        .groupBy("digest")
        .agg(*alias_columns(original="max(struct(id, url))", captures="count(*)"))
        .where("captures > 1")
        .drop("captures")
    )
    (
        lookup_join(payloads_df, originals_df, ["digest"])
        .withColumn("original", expr("nullif(original, struct(id, url))"))
        .mapInArrow(partial(_lines, layout=layout, date=date), "line binary")
        .select(col("line").cast("string"))
        .write.option("maxRecordsPerFile", layout.pages_per_file)
        .text(output_dir, compression="none", lineSep="\x00")
    )
    for path in filesystem.find(pages_df.sparkSession, output_dir, "part-*.txt"):
        filesystem.rename(
            pages_df.sparkSession, path, f"{path.removesuffix('.txt')}.warc.gz"
        )


def _iter_raw_records(batches: Iterator[pa.RecordBatch]) -> Iterator[Record]:
    rows = (
        (file_id, chunk.as_py())
        for batch in batches
        for file_id, chunk in zip(batch["file"].to_numpy().tolist(), batch["piece"])
    )
    for _, file_rows in groupby(rows, itemgetter(0)):
        yield from scan_records(
            MAGIC * (i > 0) + chunk for i, (_, chunk) in enumerate(file_rows)
        )


def _get_segment_origin_id(fields: dict[str, str]) -> str | None:
    """Return the ID shared by all segments of a record, or None if it is unsegmented."""
    if "warc-segment-number" not in fields:
        return None
    return fields.get("warc-segment-origin-id") or fields.get("warc-record-id") or None


def _extract_payload(
    blocks: list[bytes] | None, content_type: str | None
) -> bytes | None:
    if blocks is None:
        return None
    block = b"".join(blocks)
    is_http = (content_type or "").lower().startswith("application/http")
    return http_payload(block) if is_http else block


def _get_field_values(records: list[Record], name: str) -> list:
    if name in _TEXT_FIELDS:
        return [record.fields.get(_TEXT_FIELDS[name]) for record in records]
    if name in _NUMBER_FIELDS:
        return [
            parse_int64(record.fields.get(_NUMBER_FIELDS[name])) for record in records
        ]
    if name == "origin":
        return [_get_segment_origin_id(record.fields) for record in records]
    if name == "payload":
        return [
            (
                None
                if problem or fields.get("warc-type") == "revisit"
                else _extract_payload([block], fields.get("content-type"))
            )
            for fields, block, problem in records
        ]
    return [getattr(record, name) for record in records]


def _parse_records(
    batches: Iterator[pa.RecordBatch], segmented: bool
) -> Iterator[pa.RecordBatch]:
    """Yield batches of raw segments if ``segmented``, otherwise of decoded unsegmented records."""
    schema = _RAW_RECORD_SCHEMA if segmented else _DECODED_RECORD_SCHEMA
    records, buffered_bytes = [], 0
    for record in _iter_raw_records(batches):
        if (_get_segment_origin_id(record.fields) is not None) != segmented:
            continue
        records.append(record)
        buffered_bytes += len(record.block) + 100 * len(record.fields)
        if buffered_bytes >= SLICE_BYTES:
            yield pa.record_batch(
                [_get_field_values(records, name) for name in schema.names], schema
            )
            records, buffered_bytes = [], 0
    yield pa.record_batch(
        [_get_field_values(records, name) for name in schema.names], schema
    )


def _read_archive_chunks(spark: SparkSession, path: str) -> DataFrame:
    """Read all archives as byte chunks, keeping each file's chunks in order and in one task.

    Compressed archives of any size are streamed and split at every possible record start.
    Uncompressed archives are read whole, because Spark could otherwise start a new input split
    at a record marker inside a payload.
    """
    options_by_glob = {
        "*.warc.gz": {"lineSep": MAGIC.decode()},
        "*.warc": {"wholetext": True},
    }
    compressed_df, uncompressed_df = (
        spark.read.text(
            path, pathGlobFilter=pattern, recursiveFileLookup=True, **options
        ).select(
            *alias_columns(file="xxhash64(_metadata.file_path)", piece="binary(value)")
        )
        for pattern, options in options_by_glob.items()
    )
    return compressed_df.union(uncompressed_df)


def reassemble_segments(segments_df: DataFrame) -> DataFrame:
    """Return the first segment's header, ordered ``blocks`` and any ``problem`` per ``origin``.

    Segments are deduplicated, starting map-side before the shuffle. Each record is emitted once
    per stored copy of its first segment, and at least once.
    """
    grouped_df = segments_df.groupBy("origin").agg(
        *alias_columns(
            parts="array_sort(collect_set(struct(number, total_length, block)))",
            header=f"max(IF(number = 1, struct({', '.join(_HEADER_COLUMNS)}), NULL))",
            captures="count_if(number = 1)",
            problem="min(problem)",
        )
    )
    problem_sql = """CASE
        WHEN problem IS NOT NULL THEN problem
        WHEN size(array_distinct(parts.number)) < size(parts) THEN 'conflicting segments'
        WHEN parts.number <> sequence(1L, size(parts))
          OR element_at(parts, -1).total_length IS NULL THEN 'missing segment'
        WHEN element_at(parts, -1).total_length
          <> aggregate(parts, 0L, (total, part) -> total + length(part.block))
          THEN 'wrong total length'
    END"""
    return grouped_df.select(
        col("origin").alias("record_id"),
        *(col("header")[name].alias(name) for name in _HEADER_COLUMNS[1:]),
        *alias_columns(problem=problem_sql, blocks="parts.block"),
        explode(expr("sequence(1, greatest(captures, 1))")).alias("capture"),
    ).drop("capture")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``.warc.gz`` and ``.warc`` files under a path, with one row per logical record.

    The columns are ``record_id``, ``record_type``, ``url``, ``date``, ``content_type``,
    ``refers_to``, ``declared_digest`` and ``page_id`` (null if the field is missing), the number of
    ``segments``, ``payload`` and ``problem``. Corrupt records are kept, with the error in
    ``problem`` and a null payload. Revisit records also have a null payload; see
    :func:`resolve_revisits`. Returns an empty DataFrame if the path contains no archives.
    """
    unsegmented_df, segments_df = (
        _read_archive_chunks(spark, path).mapInArrow(
            partial(_parse_records, segmented=segmented), from_arrow_schema(schema)
        )
        for segmented, schema in (
            (False, _DECODED_RECORD_SCHEMA),
            (True, _RAW_RECORD_SCHEMA),
        )
    )
    has_payload = expr("problem IS NULL AND NOT record_type <=> 'revisit'")
    payload = batched_udf(_extract_payload, "binary")(
        when(has_payload, col("blocks")), "content_type"
    )
    reassembled_df = reassemble_segments(segments_df).withColumns(
        {"payload": payload, "segments": size("blocks")}
    )
    records_df = unsegmented_df.withColumn("segments", lit(1)).unionByName(
        reassembled_df.drop("blocks")
    )
    decode_error = when(has_payload & isnull("payload"), "broken chunked framing")
    return records_df.select(
        *_HEADER_COLUMNS,
        "segments",
        "payload",
        coalesce("problem", decode_error).alias("problem"),
    )


def resolve_revisits(
    records_df: DataFrame, copy_columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill in each revisit's ``copy_columns`` from the record it references.

    Also adds that record's page ID as ``original_page_id``. Both it and the copied columns are null
    if the referenced record is missing. The input is scanned more than once, so materialize it
    first, and copy digests instead of payloads where possible. Skewed join keys (records with very
    many revisits) are spread across multiple tasks.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    values = struct("page_id", *map(column, copy_columns))
    originals_df = (
        records_df.where(~is_revisit)
        .groupBy(col("record_id").alias("refers_to"))
        .agg(F.max(values).alias("original"))
    )
    revisits_df = wrap_rows(records_df.where(is_revisit), refers_to=col("refers_to"))
    resolved_df = unwrap_rows(
        lookup_join(revisits_df, originals_df, ["refers_to"]),
        {name: col("original")[name] for name in copy_columns}
        | {"original_page_id": col("original.page_id")},
    )
    non_revisits_df = records_df.where(~is_revisit).withColumn(
        "original_page_id", lit(None).cast("bigint")
    )
    return non_revisits_df.union(resolved_df)
