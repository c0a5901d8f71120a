"""Test content-defined chunking and compare passage deduplication with a brute-force reference."""

from collections import Counter
from random import Random

import numpy as np

from foldwright.llm.chunk_dedup import (
    GEAR_TABLE,
    chunk_text,
    chunk_spans,
    gear_hashes,
    remove_repeated_passages,
)
from foldwright.llm.queries import substring_dedup
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import read_input, collect_sorted_rows


def deduplicate_words_brute_force(
    texts: list[str], window_size: int = 50
) -> list[list[str]]:
    seen, deduplicated = set(), []
    for words in map(str.split, texts):
        windows = [
            tuple(words[i : i + window_size])
            for i in range(len(words) - window_size + 1)
        ]
        duplicate_indices = {
            i + j
            for i, window in enumerate(windows)
            if window in seen
            for j in range(window_size)
        }
        deduplicated.append(
            [word for i, word in enumerate(words) if i not in duplicate_indices]
        )
        seen.update(windows)
    return deduplicated


def test_vectorised_gear_hash_matches_rolling_hash():
    data = Random(0).randbytes(200)
    rolling_hash = 0
    expected = []
    for byte in data:
        rolling_hash = ((rolling_hash << 1) + int(GEAR_TABLE[byte])) % 2**16
        expected.append(rolling_hash)
    assert gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected


def test_chunks_vary_in_length_and_are_stable_after_insertion():
    words = generate_text(Random(1), 3000).encode().split()
    bounds, digests = chunk_text(b" ".join(words))
    _, shifted_digests = chunk_text(
        b"\n".join([*words[:1500], b"inserted", *words[1500:]])
    )
    lengths = np.diff(bounds)[1:-1]
    assert (bounds[0], bounds[-1], lengths.min()) == (0, 3000, 5)
    assert 8 < lengths.mean() < 10
    assert len(set(digests) - set(shifted_digests)) <= 3


def test_window_maps_to_same_chunk_regardless_of_context():
    rng = Random(4)
    for trial in range(200):
        vocabulary = [
            list("abc"),
            generate_text(rng, 300).split(),
            ["so"] * 20 + ["no"],
        ][trial % 3]
        words = rng.choices(vocabulary, k=rng.randint(0, 90))
        _, window_counts, digests, _ = chunk_spans(" ".join(words).encode(), 50, 4)
        windows = [" ".join(words[i : i + 50]).encode() for i in range(len(words) - 49)]
        expected = [chunk_spans(window, 50, 4)[2].item() for window in windows]
        assert np.repeat(digests, window_counts).tolist() == expected


def test_matches_brute_force_on_excerpts_periodic_and_spliced_text(spark):
    rng = Random(5)
    passages = [generate_text(rng, rng.randint(50, 62)).split() for _ in range(100)]
    texts = [" ".join(words[rng.randint(0, 5) :][:45]) for words in passages]
    texts += [
        f"{generate_text(rng, 9)} {' '.join(words)} {generate_text(rng, 9)}"
        for words in passages * 2
    ]
    phrases = [
        f"{generate_text(rng, period)} " * (200 // period) for period in range(1, 7)
    ]
    texts += [
        f"{generate_text(rng, 20)} {phrase} {generate_text(rng, 20)}"
        for phrase in phrases * 2
    ]
    texts += [
        " ".join(first[:40] + second[-40:])
        for first, second in zip(passages, passages[1:])
    ]
    actual = collect_sorted_rows(
        remove_repeated_passages(create_documents_df(spark, texts))
    )
    assert [row[1].split() for row in actual] == deduplicate_words_brute_force(texts)


def test_substring_dedup_matches_brute_force(spark, small):
    texts = read_input(small, "documents").sort_by("doc_id")["text"].to_pylist()
    actual = [
        row[1].split() for row in collect_sorted_rows(substring_dedup(spark, small))
    ]
    assert actual == deduplicate_words_brute_force(texts)


def test_removes_injected_duplicate_passages_exactly(spark, as_on_a_cluster):
    rng = Random(2)
    passages = [generate_text(rng, length) for length in (20, 49, 50, 51, 60, 130, 400)]
    texts = [
        f"{generate_text(rng, rng.randint(1, 90))}{i} {passage} {i}{generate_text(rng, 30)}"
        for i, passage in enumerate(rng.choices(passages, [1, 1, 1, 6, 1, 1, 1], k=150))
    ]
    texts += [
        texts[3],
        passages[5],
        passages[6].replace(" ", "\n"),
        " ".join(passages[3:5]),
    ]
    actual = collect_sorted_rows(
        remove_repeated_passages(create_documents_df(spark, texts))
    )
    assert [row[1].split() for row in actual] == deduplicate_words_brute_force(texts)
    for text, (_, deduplicated, spans, num_removed) in zip(texts, actual):
        assert (
            num_removed
            == sum(span.words for span in spans)
            == len(text.split()) - len(deduplicated.split())
        )
        assert num_removed or deduplicated == text


def test_preserves_line_breaks_and_deduplicates_within_documents(spark):
    passage = generate_text(Random(3), 60)
    texts = [
        f"{passage} and {passage}",
        f"a\nb {passage}\nc",
        f"d\n{passage} e",
        f"{passage} f",
    ]
    result_df = remove_repeated_passages(
        create_documents_df(spark, texts), within_documents=True
    )
    assert [row[1] for row in collect_sorted_rows(result_df)] == [
        f"{passage} and",
        "a\nb\nc",
        "d\ne",
        "f",
    ]


def test_edge_case_rows_are_unchanged_except_later_duplicate(odd_documents):
    result_df = remove_repeated_passages(odd_documents)
    expected = Counter(
        (row[0], "" if row[0] == 12 else row[1]) for row in make_edge_case_rows()
    )
    assert Counter(collect_sorted_rows(result_df.select("doc_id", "text"))) == expected
    assert_extra_columns_preserved(result_df)


def test_handles_empty_input(no_documents):
    assert remove_repeated_passages(no_documents).collect() == []
