"""Tests for WARC round trips and for reading out-of-order and corrupt segments."""

import gzip
from collections import Counter
from hashlib import sha1
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from foldwright.llm.duckdb_sql import ARCHIVED_PAGES_SQL
from foldwright.llm.queries import warc_round_trip
from foldwright.llm.warc import (
    ArchiveLayout,
    read_archives,
    resolve_revisits,
    write_archives,
)
from foldwright.llm.warc_format import (
    decode_chunked,
    encode_chunked,
    format_record,
    scan_records,
)
from tests.llm.corpus import make_edge_case_rows
from tests.support import assert_matches_sql, collect_sorted_rows

# Synthetic payload that mimics the boundary between two WARC records.
WARC_LIKE_PAYLOAD = "0\r\n\r\n\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nWARC/1."
CHUNKED_HTTP_RESPONSE = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n5\r\nhello\r\n1\r\n!\r\n0\r\n\r\n"


def make_segment_record(
    origin_id: str, segment_number: int, block: bytes, total_length: int | None = None
) -> bytes:
    response_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": origin_id,
        "Content-Type": "application/http",
    }
    continuation_headers = {
        "WARC-Type": "continuation",
        "WARC-Segment-Origin-ID": origin_id,
    }
    segment_headers = {
        "WARC-Segment-Number": segment_number,
        "WARC-Segment-Total-Length": total_length,
    }
    return format_record(
        (continuation_headers if segment_number > 1 else response_headers)
        | segment_headers,
        block,
    )


@given(st.binary(max_size=200), st.integers(1, 40))
def test_chunked_encoding_round_trips(payload, chunk_size):
    assert decode_chunked(encode_chunked(payload, chunk_size)) == payload


@pytest.mark.parametrize(
    ("body", "payload"),
    [
        (b"A;name=value\r\n0123456789\r\n0\r\nExpires: never\r\n\r\n", b"0123456789"),
        (b"5\r\nhello\r\n", None),
        (b"4\r\nhello\r\n0\r\n\r\n", None),
        (b"zz\r\n", None),
    ],
)
def test_decode_skips_extensions_and_trailers_and_detects_corruption(body, payload):
    assert decode_chunked(body) == payload


@given(st.integers(1, 90))
def test_scan_records_is_independent_of_buffer_size(buffer_size):
    blocks = [b"", WARC_LIKE_PAYLOAD.encode(), CHUNKED_HTTP_RESPONSE]
    archive = b"".join(
        format_record({"WARC-Type": "resource"}, block) for block in blocks
    )
    buffers = (
        archive[offset : offset + buffer_size]
        for offset in range(0, len(archive), buffer_size)
    )
    assert [(record.block, record.problem) for record in scan_records(buffers)] == [
        (block, None) for block in blocks
    ]


def test_segments_are_reassembled_across_files_and_validated(spark, tmp_path):
    # The corrupt records are synthetic.
    parts = [
        CHUNKED_HTTP_RESPONSE[offset : offset + 6]
        for offset in range(0, len(CHUNKED_HTTP_RESPONSE), 6)
    ]
    total_length = len(CHUNKED_HTTP_RESPONSE)
    valid_segments = [
        make_segment_record("whole", segment_number, part)
        for segment_number, part in enumerate(parts[:-1], 1)
    ]
    records = [
        *(
            *valid_segments,
            valid_segments[4],
            make_segment_record("whole", len(parts), parts[-1], total_length),
        ),
        *(make_segment_record("gap", 1, b"a"), make_segment_record("gap", 3, b"c", 3)),
        *(
            make_segment_record("no end", 1, b"a"),
            make_segment_record("no end", 2, b"b"),
        ),
        make_segment_record("no start", 2, b"b", 2),
        *(
            make_segment_record("short", 1, b"a"),
            make_segment_record("short", 2, b"b", 3),
        ),
        *(
            make_segment_record("twice", 1, b"a"),
            make_segment_record("twice", 2, b"b", 2),
            make_segment_record("twice", 2, b"c", 2),
        ),
        *(
            make_segment_record("unframed", 1, CHUNKED_HTTP_RESPONSE[:50]),
            make_segment_record("unframed", 2, b"x", 51),
        ),
    ]
    Random(0).shuffle(records)
    truncated_record = format_record({"WARC-Record-ID": "cut"}, CHUNKED_HTTP_RESPONSE)[
        :-20
    ]
    (tmp_path / "one.warc").write_bytes(b"".join(records[::2]) + truncated_record)
    (tmp_path / "two.warc.gz").write_bytes(b"".join(map(gzip.compress, records[1::2])))
    actual_df = read_archives(spark, str(tmp_path)).select(
        "record_id", "payload", "problem"
    )
    assert collect_sorted_rows(actual_df) == [
        ("cut", None, "truncated record"),
        ("gap", None, "missing segment"),
        ("no end", None, "missing segment"),
        ("no start", None, "missing segment"),
        ("short", None, "wrong total length"),
        ("twice", None, "conflicting segments"),
        ("unframed", None, "broken chunked framing"),
        ("whole", b"hello!", None),
    ]


def test_edge_case_rows_round_trip_losslessly(
    spark, odd_documents, tmp_path, as_on_a_cluster
):
    layout = ArchiveLayout(
        revisit_bytes=100, chunk_bytes=37, segment_bytes=300, pages_per_file=4
    )
    folder = tmp_path / "archives"
    write_archives(odd_documents, str(folder), "doc_id", "lang", "text", layout=layout)
    records_df = resolve_revisits(read_archives(spark, str(folder)).checkpoint())
    expected = Counter(
        (row[0], row[2], (row[1] or "").encode()) for row in make_edge_case_rows()
    )
    assert (
        Counter(collect_sorted_rows(records_df.select("page_id", "url", "payload")))
        == expected
    )
    revisits_df = records_df.filter("record_type = 'revisit'").select(
        "page_id", "original_page_id"
    )
    assert collect_sorted_rows(revisits_df) == [(11, 12)]
    archives = [gzip.decompress(path.read_bytes()) for path in folder.glob("*.warc.gz")]
    assert (
        max(len(record.block) for data in archives for record in scan_records([data]))
        == 300
    )


def test_round_trip_matches_reference_sql(spark, tmp_path):
    payloads = ["é" * 500, "é" * 499 + "e", WARC_LIKE_PAYLOAD * 400, None, ""] * 3
    rows = [
        (page_id, "http://a.test/x y\r\nz", html)
        for page_id, html in enumerate(payloads)
    ]
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    result_df = warc_round_trip(spark, str(tmp_path))
    expected = []
    assert_matches_sql(result_df, str(tmp_path), ARCHIVED_PAGES_SQL)
    last_id_by_payload = {payload: page_id for page_id, payload in enumerate(payloads)}
    for page_id, payload in enumerate(payloads):
        data = (payload or "").encode()
        is_revisit = len(data) >= 1000 and last_id_by_payload[payload] != page_id
        type_and_original_id = (
            ("revisit", last_id_by_payload[payload])
            if is_revisit
            else ("response", None)
        )
        expected.append(
            (page_id, len(data), sha1(data).hexdigest(), *type_and_original_id)
        )
    assert collect_sorted_rows(result_df) == expected


def test_empty_input_round_trips(spark, no_documents, tmp_path):
    write_archives(no_documents, str(tmp_path / "archives"), "doc_id", "lang", "text")
    assert (
        resolve_revisits(read_archives(spark, str(tmp_path / "archives"))).collect()
        == []
    )
