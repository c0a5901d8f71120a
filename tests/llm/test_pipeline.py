"""Tests for the five pipeline stages on a corpus seeded with known cases. The toxic word is made up."""

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

CLEAN = range(100, 200)
TOXIC = range(200, 230)
COPIES = (300, 301, 302)
QUOTING = (400, 401, 402)
PASSAGE = generate_text(Random(1), 55)


@pytest.fixture(scope="module")
def location(spark, tmp_path_factory) -> str:
    rng = Random(2)
    data_dir = tmp_path_factory.mktemp("pipeline")
    original = generate_text(rng, 4000)
    texts = {
        **{n: generate_text(rng, 70) for n in CLEAN},
        **{
            n: f"{generate_text(rng, 40)} zorkum {generate_text(rng, 30)}"
            for n in TOXIC
        },
        **dict(zip(COPIES, (original, original.upper(), f"{original} more"))),
        **{
            n: f"{generate_text(rng, 200)} {PASSAGE} {generate_text(rng, 200)}"
            for n in QUOTING
        },
    }
    rows = make_edge_case_rows() + [
        (n, text, "en", f"s{n % 3}", len(text)) for n, text in texts.items()
    ]
    documents_df = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    )
    documents_df.selectExpr("*", "7 AS removed_words").write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = [(n, int(n in TOXIC)) for n in [*CLEAN[:80], *TOXIC[:20]]]
    spark.createDataFrame(labels, ["doc_id", "toxic"]).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, location, tmp_path):
    df = input_df = spark.read.parquet(f"{location}/documents.parquet")
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        assert df.schema == input_df.schema
        stage(spark, df, location).write.parquet(str(tmp_path / name))
        df = spark.read.parquet(str(tmp_path / name))
        stage_outputs.append(Counter(df.collect()))
    non_toxic, deduplicated, trimmed, mixed, chunks = stage_outputs

    assert {row.doc_id for row in Counter(input_df.collect()) - non_toxic} == set(TOXIC)
    assert {row.doc_id for row in non_toxic - deduplicated} == {
        None,
        1,
        2,
        12,
        20,
        *COPIES[1:],
    }
    assert {row.doc_id for row in trimmed - deduplicated} == set(QUOTING[1:])
    assert trimmed.total() == deduplicated.total()
    assert all(
        PASSAGE not in row.text and row.n_chars == len(row.text)
        for row in trimmed - deduplicated
    )
    partial_docs = mixed.keys() - trimmed.keys()
    assert (
        len({row.source for row in partial_docs}) == len(partial_docs)
        and max(mixed.values()) == 3
    )
    for doc in partial_docs:
        assert doc.n_chars == len(doc.text)
        assert any(
            row.doc_id == doc.doc_id and row.text.startswith(doc.text)
            for row in trimmed
        )
    packed_doc_counts = Counter(chunk.doc_id for chunk in chunks if chunk.start == 0)
    assert packed_doc_counts == Counter(row.doc_id for row in mixed.elements())
    assert Counter(corpus_pipeline.run(spark, location).collect()) == chunks


def test_empty_input_returns_no_rows(spark, location, tmp_path):
    for table in ("documents.parquet", "labels.parquet"):
        spark.read.parquet(f"{location}/{table}").limit(0).write.parquet(
            str(tmp_path / table)
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
