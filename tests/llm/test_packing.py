"""Tests for tournament-tree bin packing against linear search, and token IDs against the tokenizer."""

import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from foldwright.llm import tokenizing
from foldwright.llm.packing import (
    assemble_sequences,
    first_fit_decreasing,
    pack_documents,
)
from foldwright.llm.queries import sequence_packing
from tests.llm.corpus import create_documents_df, make_edge_case_rows
from tests.support import read_input, collect_sorted_rows


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizing.default_tokenizer_path())
    return lambda text: (*tokenizer.encode(text or "", add_special_tokens=False).ids, 2)


def assert_contiguous_packing(chunks: list, capacity: int) -> Counter:
    sequence_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


@given(st.lists(st.integers(1, 20), max_size=60))
def test_first_fit_decreasing_matches_linear_search(lengths):
    bin_loads, expected = [0] * len(lengths), {}
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        bin_index = next(
            i for i, load in enumerate(bin_loads) if load + lengths[item] <= 20
        )
        expected[item] = [bin_index, bin_loads[bin_index]]
        bin_loads[bin_index] += lengths[item]
    assert dict(enumerate(first_fit_decreasing(lengths, 20).tolist())) == expected


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 100)
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    texts = [(row[1] or "")[:500] for row in make_edge_case_rows()]
    texts += ["x. Ab,c It's a.'s", "a<|endoftext|>b 's ΟΔΟΣ \u0301e J\u030c"]
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    encoder = tokenizing.TextEncoder(tokenizer_json)
    for batch in (slice(0, 2), slice(0, 9), slice(None), slice(4, None)):
        assert encoder.encode(pa.array(texts[batch])).to_pylist() == [
            encoding.ids for encoding in expected[batch]
        ]


def test_sample_documents_are_packed_tightly(spark, tiny, ids_of):
    chunks = sequence_packing(spark, tiny).collect()
    tokens_by_doc = {
        row["doc_id"]: ids_of(row["text"])
        for row in read_input(tiny, "documents").to_pylist()
    }
    for chunk in chunks:
        token_ids = np.array(tokens_by_doc[chunk.doc_id], "<u4")
        assert chunk.doc_tokens == len(token_ids)
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.start : chunk.start + chunk.length]
        )
    sequence_lengths = assert_contiguous_packing(chunks, 4096)
    assert (
        sequence_lengths.total()
        == sum(map(len, tokens_by_doc.values()))
        > 4096 * (len(sequence_lengths) - 2)
    )


def test_edge_case_tokens_are_packed_exactly_once(
    odd_documents, ids_of, as_on_a_cluster
):
    chunks = pack_documents(odd_documents, capacity=500, group_bytes=50_000).collect()
    assert_contiguous_packing(chunks, 500)
    restored = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert chunk.start == len(restored[chunk.doc_id, chunk.copy])
        restored[chunk.doc_id, chunk.copy] += np.frombuffer(chunk.ids, "<u4").tolist()
    expected = Counter((row[0], ids_of(row[1])) for row in make_edge_case_rows())
    assert (
        Counter((doc_id, tuple(ids)) for (doc_id, _), ids in restored.items())
        == expected
    )
    repacked_df = pack_documents(
        odd_documents.coalesce(1), capacity=500, group_bytes=50_000
    )
    assert Counter(repacked_df.collect()) == Counter(chunks)


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark, ids_of):
    texts = ["a b c d e f", "g h i", "j k l m n o", None]
    sequences_df = assemble_sequences(
        pack_documents(create_documents_df(spark, texts), capacity=10), 10, 9
    )
    assert [
        tuple(np.frombuffer(row[3], "<u4")) for row in collect_sorted_rows(sequences_df)
    ] == [
        (*ids_of(texts[0]), 2),
        (*ids_of(texts[2]), 9, 9, 9),
        ids_of(texts[1]),
    ]


def test_empty_input_returns_no_rows(no_documents):
    assert pack_documents(no_documents).collect() == []
