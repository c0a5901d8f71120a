"""Tests for Order MinHash correctness and its sensitivity to edits, reordering and repetition."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from foldwright.llm.order_minhash import OrderMinHash, with_fingerprints
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_edge_case_rows,
    generate_text,
)
from tests.support import collect_sorted_rows

HIGH_RESOLUTION_MINHASH = OrderMinHash(tuples=512)


def likeness(left: str, right: str) -> float:
    sketches = [
        np.frombuffer(HIGH_RESOLUTION_MINHASH.sketch(text.encode()), np.uint32)
        for text in (left, right)
    ]
    return np.equal(*sketches).mean()


def test_kmer_occurrences_are_numbered_in_text_order():
    elements, positions = OrderMinHash(k=2).elements(b"ababab")
    assert (elements[positions.argsort()] % 2**32).tolist() == [0, 0, 1, 1, 2]


def split_mix(value: int) -> int:
    value = (value + 0x9E3779B97F4A7C15) % 2**64
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        value = (value ^ value >> shift) * factor % 2**64
    return value


def compute_reference_sketch(text: bytes, minhash: OrderMinHash) -> bytes:
    """Compute a sketch by exhaustively ranking k-mer occurrences per tuple, using integer arithmetic."""
    text = text.ljust(minhash.k, b"\xff")
    occurrences = Counter()
    elements = []
    for position in range(len(text) - minhash.k + 1):
        kmer = int.from_bytes(text[position : position + minhash.k], "little")
        kmer_hash = kmer * 0x9E3779B97F4A7C15 % 2**64 >> 32
        priority = split_mix(kmer_hash << 32 | occurrences[kmer_hash])
        probes = [
            (priority + step * (priority >> 16 | 1)) % minhash.tuples
            for step in range(minhash.tuples)
        ]
        elements.append((position, kmer_hash, priority, probes))
        occurrences[kmer_hash] += 1
    sketch = b""
    for tuple_index in range(minhash.tuples):
        ranking = sorted(elements, key=lambda x: (x[3].index(tuple_index), x[2]))
        digest = 0
        for _, kmer_hash, *_ in sorted(ranking[: minhash.tuple_length]):
            digest = split_mix(digest ^ kmer_hash)
        sketch += (digest % 2**32).to_bytes(4)
    return sketch


@pytest.mark.parametrize("size", [0, 3, 9, 10, 40, 700, 3000])
def test_sketch_matches_exhaustive_ranking(size):
    minhash = OrderMinHash(tuple_length=3, tuples=16)
    text = bytes(Random(size).choices(b"ab", k=size))
    assert minhash.sketch(text) == compute_reference_sketch(text, minhash)


def test_similarity_decreases_as_more_text_is_replaced():
    text = generate_text(Random(0), 600)
    replacement = generate_text(Random(1), 600)
    for replaced_fraction in (0, 0.1, 1 / 3, 0.7, 1):
        prefix_length = round(len(text) * (1 - replaced_fraction))
        jaccard = (1 - replaced_fraction) / (1 + replaced_fraction)
        edited = text[:prefix_length] + replacement[: len(text) - prefix_length]
        assert likeness(text, edited) == pytest.approx(jaccard**2, abs=0.06)


def test_reordering_and_repetition_reduce_similarity_despite_shared_kmers():
    first = generate_text(Random(0), 300)
    second = generate_text(Random(1), 300)
    assert likeness(first + second, second + first) == pytest.approx(0.5, abs=0.08)
    assert likeness(first, first * 2) < 0.7


def test_edge_case_fingerprints_match_local_sketches(odd_documents):
    minhash = OrderMinHash()
    result_df = with_fingerprints(odd_documents)
    expected = Counter(
        (row[0], minhash.sketch((row[1] or "").encode()))
        for row in make_edge_case_rows()
    )
    assert (
        Counter(collect_sorted_rows(result_df.select("doc_id", "fingerprint")))
        == expected
    )
    assert_extra_columns_preserved(result_df)
    empty_sketch = when(col("doc_id") < 3, lit(minhash.sketch(b"")))
    similarity_df = result_df.filter("doc_id BETWEEN 0 AND 3").select(
        "doc_id", minhash.likeness(col("fingerprint"), empty_sketch)
    )
    assert collect_sorted_rows(similarity_df) == [
        (0, 1.0),
        (1, 1.0),
        (2, 0.0),
        (3, None),
    ]


def test_empty_input_returns_no_rows(no_documents):
    assert with_fingerprints(no_documents).collect() == []
