"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from foldwright.llm import jaccard_join as joining
from foldwright.llm import shingle_sets
from foldwright.llm.jaccard_join import jaccard_components, jaccard_join
from foldwright.llm.queries import jaccard_groups
from foldwright.llm.shingle_sets import Similarity, shingle_hashes
from foldwright.runtime.workspace import materialize
from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text
from tests.support import read_input, collect_sorted_rows

STRICT_SIMILARITY = Similarity(shingle_words=3, percent=90)


def get_shingles(text: str | None, length: int) -> frozenset:
    words = tuple((text or "").encode().lower().split())
    starts = range(max(len(words) - length + 1, 1) if words else 0)
    return frozenset(words[start : start + length] for start in starts)


def find_similar_pairs_brute_force(
    sets: list[frozenset], percent: int
) -> list[tuple[int, int, int, int]]:
    pair_sizes = [
        (i, j, len(a & b), len(a) + len(b))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if a and b
    ]
    return [
        (i, j, n, total - n)
        for i, j, n, total in pair_sizes
        if 100 * n >= percent * (total - n)
    ]


def compute_reference_components(rows: list[tuple], similarity: Similarity) -> Counter:
    sets = [get_shingles(row[1], similarity.shingle_words) for row in rows]
    groups = [{index} for index in range(len(rows))]
    for i, j, *_ in find_similar_pairs_brute_force(sets, similarity.percent):
        merged = groups[i] | groups[j]
        for member in merged:
            groups[member] = merged
    ids = [{rows[member][0] for member in group} - {None} for group in groups]
    return Counter(
        (row[0], len(shingles), min(group, default=None))
        for row, shingles, group in zip(rows, sets, ids)
    )


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = generate_text(
            rng, 1
        ).split() * rng.randint(0, 2)
    return " ".join(words)


def generate_near_duplicates(seed: int) -> list[str]:
    """Generate texts above and below the threshold via edit chains, shared passages and small alphabets."""
    rng, texts = Random(seed), []
    for _ in range(12):
        variants = [generate_text(rng, rng.choice([12, 60, 150, 400]))]
        for _ in range(12):
            variants.append(
                apply_random_edits(rng, rng.choice(variants), rng.randint(0, 4))
            )
        texts += variants
    passage = generate_text(rng, 200)
    texts += [f"{generate_text(rng, rng.randint(1, 30))} {passage}" for _ in range(40)]
    texts += [" ".join(rng.choices("abC", k=rng.randint(1, 90))) for _ in range(40)]
    rng.shuffle(texts)
    return texts


@pytest.fixture
def small_parts(monkeypatch):
    monkeypatch.setattr(shingle_sets, "BLOCK_BYTES", 5000)
    monkeypatch.setattr(shingle_sets, "RANGE_BYTES", 30_000)
    monkeypatch.setattr(joining, "TILE_ENTRIES", 4)


@pytest.mark.parametrize("length", [1, 3, 5])
def test_shingle_hashes_preserve_set_sizes_and_overlaps(length):
    texts = [row[1] or "" for row in make_edge_case_rows()] + [
        "a b",
        "b a",
        "A  b",
        "a b a b a b a",
        "É é",
    ]
    hashes, sizes = shingle_hashes(pa.array(texts), length)
    actual = [
        set(doc_hashes.tolist())
        for doc_hashes in np.split(hashes, np.cumsum(sizes)[:-1])
    ]
    expected = [get_shingles(text, length) for text in texts]
    assert sizes.tolist() == list(map(len, expected))
    assert find_similar_pairs_brute_force(actual, 0) == find_similar_pairs_brute_force(
        expected, 0
    )


@pytest.mark.parametrize("similarity", [STRICT_SIMILARITY, Similarity(2, 55, orders=1)])
def test_join_matches_brute_force_on_distinct_sets(spark, small_parts, similarity):
    texts = generate_near_duplicates(1)
    sets = [get_shingles(text, similarity.shingle_words) for text in texts]
    edges_df, members_df = jaccard_join(
        create_documents_df(spark, texts), similarity=similarity
    )
    assert collect_sorted_rows(members_df) == [
        (n, len(shingles), sets.index(shingles)) for n, shingles in enumerate(sets)
    ]
    distinct_sets = [
        shingles if sets.index(shingles) == n else frozenset()
        for n, shingles in enumerate(sets)
    ]
    assert collect_sorted_rows(edges_df) == find_similar_pairs_brute_force(
        distinct_sets, similarity.percent
    )


def test_components_match_reference_with_long_posting_lists(
    spark, as_on_a_cluster, small_parts, monkeypatch
):
    monkeypatch.setattr(joining, "CROWDED", 2)
    texts = generate_near_duplicates(2)
    result_df = jaccard_components(
        create_documents_df(spark, texts), similarity=STRICT_SIMILARITY
    )
    assert Counter(result_df.collect()) == compute_reference_components(
        list(enumerate(texts)), STRICT_SIMILARITY
    )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(10)]
    texts = [" ".join(words), " ".join(words[:9]), " ".join(words[2:])]
    result_df = jaccard_components(
        create_documents_df(spark, texts), similarity=Similarity(1, 90)
    )
    assert collect_sorted_rows(result_df) == [(0, 10, 0), (1, 9, 0), (2, 8, 2)]


def test_comparison_count_is_linear_for_near_duplicates(spark, monkeypatch):
    rng = Random(3)
    candidate_counts = []
    verify_candidates = joining._links
    original = generate_text(rng, 300)
    texts = [original] + [apply_random_edits(rng, original, 2) for _ in range(1500)]

    def count_and_verify(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return verify_candidates(candidates_df, *args)

    monkeypatch.setattr(joining, "_links", count_and_verify)
    result_df = jaccard_components(
        create_documents_df(spark, texts), similarity=STRICT_SIMILARITY
    )
    assert {row.component_id for row in result_df.collect()} == {0}
    assert sum(candidate_counts) < 2 * len(texts)


def test_prefix_filter_requires_overlap_under_every_ordering(spark):
    rows = [(0, [[1], [2]]), (1, [[1], [3]]), (2, [[3], [2]]), (3, [[1], [2]])]
    sets_df = spark.createDataFrame(rows, "node long, prefixes array<array<long>>")
    pairs_df = spark.createDataFrame([(0, 1), (0, 2), (0, 3)], "left long, right long")
    edges_df = joining._links(
        pairs_df, sets_df.selectExpr("*", "array(1L) AS shingles"), 90, materialize
    )
    assert collect_sorted_rows(edges_df) == [(0, 3, 1, 1)]


def test_handles_edge_case_rows_and_empty_input(odd_documents, no_documents):
    result_df = jaccard_components(odd_documents)
    assert Counter(result_df.collect()) == compute_reference_components(
        make_edge_case_rows(), Similarity()
    )
    assert jaccard_components(no_documents).collect() == []
    assert [df.collect() for df in jaccard_join(no_documents)] == [[], []]


def test_jaccard_groups_query_matches_brute_force(spark, small):
    table = read_input(small, "documents")
    rows = list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    assert Counter(
        jaccard_groups(spark, small).collect()
    ) == compute_reference_components(rows, STRICT_SIMILARITY)
