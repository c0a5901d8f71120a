"""Tests for reading a large file in parallel splits. All malformed files here are synthetic."""

import csv
import gzip
import io
import json
import struct
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from foldwright.plans.parcels.inputs import load_narrow_parcels
from foldwright.plans.questions.inputs import (
    load_vector_file,
    locate_pairs,
    read_word_vectors,
)
from foldwright.sources import json_files
from foldwright.sources.csv_files import _CsvFraming, read_csv_by_name
from foldwright.sources.schemas import SCHEMAS
from tests.odd_tables import EDGE_CASE_TEXTS
from tests.support import read_report, collect_sorted_rows

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
CSV_EDGE_CASE_FIELDS = [
    'x"\r\n7,a,b\r\n8,"c',
    "1,2,3\n" * 400,
    '"',
    '""\n',
    "\r",
    "\n\n",
    "a\\",
    '\\",{',
]


@pytest.fixture
def small_splits(configure):
    configure(
        {
            MAX_PARTITION_BYTES_KEY: "701",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "9",
        }
    )


def count_nonempty_partitions(df) -> int:
    return df.select(spark_partition_id()).distinct().count()


def to_csv_bytes(*fields) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().encode()


@settings(max_examples=500, deadline=None)
@given(st.text('a,"\n', max_size=30), st.integers(0, 30))
def test_record_boundaries_match_csv_module(text, split_index):
    lines = [line + "\n" for line in text.split("\n")]
    reader = csv.reader([*lines, "end\n"])
    end_lines = [reader.line_num for record in reader if record][:-1]

    boundaries, state, offset = [], 0, 0
    for chunk in filter(None, (lines[:split_index], lines[split_index:])):
        end_offsets, _, state = _CsvFraming().reader(pa.array(chunk, pa.binary()))(
            state
        )
        boundaries = [*boundaries, *(end_offsets + offset)]
        offset = offset + len("".join(chunk))
    assert boundaries == [len("".join(lines[:end_line])) for end_line in end_lines]


@pytest.mark.parametrize(
    ("mark", "cut"), [(b"", 0), (b"\xef\xbb\xbf", 2)], ids=["plain", "marked"]
)
def test_record_numbers_and_byte_offsets_across_splits(
    spark, small_splits, tmp_path, mark, cut
):
    rng = Random(0)
    texts = [
        text or "" for text in EDGE_CASE_TEXTS if len(text or "") < 300
    ] + CSV_EDGE_CASE_FIELDS
    content = mark + to_csv_bytes("test_id", "question1", "question2")
    expected = []
    for record_number, text in enumerate(texts * 2, 1):
        fields = rng.randrange(99), text, rng.choice(texts)
        content += b"\r\n" * (record_number % 17 == 0)
        expected.append((record_number, len(content), *fields))
        content += to_csv_bytes(*fields)
    (tmp_path / "pairs.csv").write_bytes(content[: len(content) - cut])

    pairs_df = locate_pairs(spark, str(tmp_path / "pairs.csv"))
    # Change the split size to simulate the cluster resizing between the two read passes.
    spark.conf.set(MAX_PARTITION_BYTES_KEY, "5000")
    assert collect_sorted_rows(pairs_df) == expected
    assert count_nonempty_partitions(pairs_df) > 4


def test_reads_compressed_files_and_rejects_unterminated_quote(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(b'a,b,c\n1,"x\r\ny",\n'))
    assert collect_sorted_rows(locate_pairs(spark, str(tmp_path))) == [
        (1, 6, 1, "x\r\ny", "")
    ]
    (tmp_path / "b.csv").write_bytes(b'a,b,c\n1,"x,y\n')
    with pytest.raises(ValueError, match="b.csv ends inside a quoted field"):
        locate_pairs(spark, str(tmp_path))


def test_read_csv_by_name_preserves_quoted_crlf_and_splits_file(
    spark, small_splits, tmp_path
):
    column_names = SCHEMAS["parcels"].names[::-1]
    path = tmp_path / "parcels.csv"
    records = [
        to_csv_bytes("x\r\ny", " 07", *[""] * 19, "2.5", parcel_id)
        for parcel_id in range(200)
    ]
    path.write_bytes(b"".join([to_csv_bytes(*column_names), *records]))
    parcels_df = load_narrow_parcels(spark, str(path), str(tmp_path / "store"))
    actual = collect_sorted_rows(
        parcels_df.select("parcelid", "bedroomcnt", "spaflag", "taxlateflag")
    )
    assert actual == [(parcel_id, 2.5, " 07", "x\r\ny") for parcel_id in range(200)]
    parsed_df = read_csv_by_name(spark, str(path), SCHEMAS["parcels"], multiline=True)
    assert count_nonempty_partitions(parsed_df) > 4


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2.csv").write_text("b,a\n1,2\n")
    schema = StructType.fromDDL("a INT, b INT")
    with pytest.raises(Exception, match="header differs"):
        read_csv_by_name(spark, str(tmp_path), schema, multiline=True).collect()


def test_large_json_documents_are_split_at_entry_boundaries(
    spark, small_splits, configure, tmp_path
):
    texts = [
        text
        for text in [*EDGE_CASE_TEXTS, *CSV_EDGE_CASE_FIELDS, '},"id":{"0":1', "]"]
        if len(text or "") < 300
    ]
    expected = []
    for file_index, indent in enumerate((None, 1)):
        values = [
            (file_index * 2**61 + i, text, [text, "a,b"])
            for i, text in enumerate(texts)
        ]
        rows = {f'{i},"}}': row for i, row in enumerate(values)}
        rows["bare"] = (-1 - file_index, None, [])
        document = {"empty": {}, 'other, "column"': {"0": {"id": {"0": [1, 2]}}}}
        for i, name in enumerate(("id", "text", "tags")):
            row_keys = Random(i).sample(sorted(rows), len(rows))
            document |= {
                name: {key: rows[key][i] for key in row_keys},
                f"null{i}": None,
            }
        content = json.dumps(document, indent=indent, ensure_ascii=bool(indent))
        (tmp_path / f"{file_index}.json").write_text(content + "\n")
        expected += [(*row, None) for row in rows.values()]

    schema = StructType.fromDDL(
        "id BIGINT, text STRING, tags ARRAY<STRING>, absent INT"
    )
    assert collect_sorted_rows(
        json_files.read_json_columns(spark, str(tmp_path), schema)
    ) == sorted(expected)
    configure({json_files.WHOLE_DOCUMENT_SETTING: "1000"})
    assert collect_sorted_rows(
        json_files.read_json_columns(spark, str(tmp_path), schema)
    ) == sorted(expected)
    chunks_df = json_files._read_chunks_as_documents(spark, str(tmp_path / "0.json"))
    assert max(len(chunk.document) for chunk in chunks_df.collect()) < 1000

    (tmp_path / "0.json").write_text(content[:-9])
    with pytest.raises(ValueError, match="0.json is cut short"):
        json_files.read_json_columns(spark, str(tmp_path), schema)


def make_binary_vector_file(newline_probability: float) -> tuple[bytes, list[tuple]]:
    """Return file bytes and expected rows for 50-float vectors with many space and newline bytes."""
    rng, content, rows = Random(0), b"40 50\n", []
    for word in [
        "café",
        "café",
        "Café",
        "New_York",
        "a\rb",
        *[f"w{n}" for n in range(35)],
    ]:
        vector_bytes = bytes(
            rng.choices(rng.choice([b" ", b"\0", b" \n?", b"?@A"]), k=200)
        )
        content += (
            word.encode()
            + b" "
            + vector_bytes
            + b"\n" * (rng.random() < newline_probability)
        )
        rows.append((word, list(struct.unpack("<50f", vector_bytes))))
    return content, sorted(rows)


def test_load_vector_file_writes_table_readable_by_jobs(spark, tmp_path):
    content, expected = make_binary_vector_file(1)
    (tmp_path / "word_vectors.bin").write_bytes(content)
    assert (
        collect_sorted_rows(read_word_vectors(spark, str(tmp_path)).table) == expected
    )
    load_vector_file(
        spark, str(tmp_path / "word_vectors.bin"), str(tmp_path / "tables")
    )
    assert (
        collect_sorted_rows(read_word_vectors(spark, str(tmp_path / "tables")).table)
        == expected
    )
    assert read_report(tmp_path / "tables")["words"] == 40
