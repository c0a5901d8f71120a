"""Test collocation mining against a brute-force n-gram count."""

import re
from collections import Counter
from random import Random

import numpy as np

from foldwright.llm.collocations import mine_collocations, with_min_split_score
from foldwright.llm.pair_tiles import TileSizes, Tiling
from foldwright.llm.queries import top_collocations
from tests.llm.corpus import make_edge_case_rows
from tests.support import read_input, collect_sorted_rows

TINY_TILES = TileSizes(head_ids=2, stripe_pairs=900, dense_cells=40, block_bytes=4000)


def compute_reference_ranking(
    texts: list[str], min_count: int, max_words: int
) -> list[tuple]:
    ngram_counts = Counter()
    for text in texts:
        for segment in re.split(rb"[.,;:!?\x0A-\x0D]", text.encode().lower()):
            words = re.findall(rb"[^\x20\x09]+", segment)
            for length in range(1, max_words + 1):
                ngram_counts.update(zip(*[words[start:] for start in range(length)]))
    total_words = sum(
        count for phrase, count in ngram_counts.items() if len(phrase) == 1
    )
    frequent = {
        phrase: count
        for phrase, count in ngram_counts.items()
        if len(phrase) > 1 and count >= min_count
    }
    subsumed = {
        phrase[start:end]
        for phrase, count in frequent.items()
        for start in range(len(phrase))
        for end in range(start + 2, len(phrase) + 1)
        if end - start < len(phrase)
        and 100 * count >= 80 * ngram_counts[phrase[start:end]]
    }
    rows = []
    for phrase in frequent.keys() - subsumed:
        split_counts = [
            (ngram_counts[phrase[:k]], ngram_counts[phrase[k:]])
            for k in range(1, len(phrase))
        ]
        scores = [
            2_000_000 * ngram_counts[phrase] // sum(pair) for pair in split_counts
        ]
        rows.append(
            (
                -min(scores),
                -ngram_counts[phrase],
                b" ".join(phrase),
                split_counts[np.argmin(scores)],
            )
        )
    return [
        (rank, phrase.decode(), -neg_count, *split_counts, total_words, -neg_score)
        for rank, (neg_score, neg_count, phrase, split_counts) in enumerate(
            sorted(rows), 1
        )
    ]


def compute_reference_collocations(
    rows, min_count: int = 30, max_words: int = 4
) -> list[tuple]:
    texts_by_lang = {}
    for text, lang in rows:
        texts_by_lang.setdefault("und" if lang is None else lang, []).append(text or "")
    return [
        (lang, *row)
        for lang, texts in sorted(texts_by_lang.items())
        for row in compute_reference_ranking(texts, min_count, max_words)
    ]


def generate_skewed_corpus(seed: int) -> list[tuple[str, str | None]]:
    """Generate (text, lang) rows with skewed word frequencies, fixed phrases and all separators."""
    rng = Random(seed)
    terms = [
        "a",
        "A",
        "É",
        "é",
        "New York",
        "new york city",
        "ha ha ha",
        "x\x1cy",
        "p q r s t u",
    ]
    terms += [f"w{i}" for i in range(80)]
    separators = [" "] * 30 + ["\t", "  ", *".,;:!?\n\x0b\x0c\r"]

    def generate_document() -> str:
        weights = [1 / rank for rank in range(1, len(terms) + 1)]
        sampled_terms = rng.choices(terms, weights, k=rng.randint(0, 120))
        return "".join(term + rng.choice(separators) for term in sampled_terms).rstrip()

    return [
        (generate_document(), rng.choice(["en", "en", "de", None, "und", ""]))
        for _ in range(250)
    ]


def test_dense_and_sparse_stripes_count_every_pair():
    rng = np.random.default_rng(0)
    left, right = (rng.zipf(1.4, 20_000) % 700 for _ in range(2))
    tiling = Tiling.for_masses([0, 2, 32, 700], [9000, 8000, 3000], TINY_TILES)
    stripes, addresses = tiling.locate(left, right)
    actual = {}
    for stripe in np.unique(stripes):
        stripe_addresses = addresses[stripes == stripe]
        frequent, counts = tiling.frequent(
            stripe, stripe_addresses, np.ones(len(stripe_addresses), np.int32), 3
        )
        actual.update(zip(zip(*tiling.pairs_at(stripe, frequent)), counts))
    assert {tiling.is_dense(stripe) for stripe in np.unique(stripes)} == {True, False}
    assert actual == {
        pair: count for pair, count in Counter(zip(left, right)).items() if count >= 3
    }


def test_matches_reference_with_multiple_blocks_tiles_and_levels(
    spark, as_on_a_cluster
):
    rows = generate_skewed_corpus(1)
    documents_df = spark.createDataFrame(rows, "body string, tongue string")
    result_df = mine_collocations(
        documents_df, "body", "tongue", min_count=3, max_words=5, sizes=TINY_TILES
    )
    assert collect_sorted_rows(result_df) == compute_reference_collocations(rows, 3, 5)


def test_longer_phrase_subsumes_subphrase_at_80_percent_threshold(spark):
    rows = [("a b c. " * 8 + "a b. " * 2 + "b c. " * 3, "en")]
    result_df = mine_collocations(
        spark.createDataFrame(rows, "text string, lang string"), min_count=8
    )
    assert collect_sorted_rows(result_df) == [
        ("en", 1, "b c", 11, 13, 11, 34, 916_666),
        ("en", 2, "a b c", 8, 10, 11, 34, 761_904),
    ]


def test_scores_are_exact_when_intermediates_exceed_64_bits(spark):
    count, int64_max = 2**61 + 12345, 2**63 - 1
    phrases_df = spark.createDataFrame(
        [("en", "a b c", count, [int64_max - 5, int64_max], [int64_max, int64_max])],
        "lang string, phrase string, count long, heads array<long>, tails array<long>",
    )
    score = 2_000_000 * count // (2 * int64_max)
    assert collect_sorted_rows(with_min_split_score(phrases_df)) == [
        ("en", "a b c", count, int64_max - 5, int64_max, score)
    ]


def test_handles_edge_case_rows_and_empty_input(odd_documents, no_documents):
    expected = compute_reference_collocations(
        [row[1:3] for row in make_edge_case_rows()], min_count=2
    )
    assert (
        collect_sorted_rows(mine_collocations(odd_documents, min_count=2)) == expected
    )
    assert mine_collocations(no_documents).collect() == []


def test_top_collocations_matches_reference(spark, small):
    table = read_input(small, "documents")
    expected = compute_reference_collocations(
        zip(table["text"].to_pylist(), table["lang"].to_pylist())
    )
    assert collect_sorted_rows(top_collocations(spark, small, top=200)) == [
        r for r in expected if r[1] <= 200
    ]
