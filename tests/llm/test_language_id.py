"""Tests for language profiles against a reference implementation, and for held-out accuracy."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from foldwright.llm import language_id
from foldwright.llm.language_id import (
    HypervectorSpace,
    fit_language_profiles,
    identify_languages,
)
from foldwright.llm.queries import language_predictions
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import read_input, collect_sorted_rows


def compute_reference_profile(space: HypervectorSpace, symbols: str) -> np.ndarray:
    vectors = 1 - 2 * space.letter_bits(
        np.array([ord(symbol) for symbol in symbols])
    ).astype(int)
    trigrams = zip(
        np.roll(vectors, 2, axis=1), np.roll(vectors[1:], 1, axis=1), vectors[2:]
    )
    return sum((a * b * c for a, b, c in trigrams), np.zeros(space.dimensions))


@pytest.mark.parametrize("span", [3, 1000])
def test_profile_equals_sum_of_trigram_hypervectors(monkeypatch, span):
    monkeypatch.setattr(language_id, "SLICE_BYTES", span)
    monkeypatch.setattr(language_id, "_GRAMS_AT_ONCE", 4)
    space = HypervectorSpace(128)
    texts = {
        "Abab, abab!": " abab abab ",
        "": " ",
        "7 É": " é ",
        "地铁 हिंदी": " 地铁 हिंदी ",
        "4": " ",
    }
    bundles, has_letter = space.bundle(pa.array(list(texts)), np.arange(len(texts)))
    np.testing.assert_array_equal(
        bundles,
        [compute_reference_profile(space, normalized) for normalized in texts.values()],
    )
    assert has_letter.tolist() == [True, False, True, True, False]


@pytest.mark.parametrize("letters", [1, 255, 256, 3000])
def test_profiles_match_reference_across_alphabet_sizes(letters):
    rng, space = Random(letters), HypervectorSpace(64)
    alphabet = "".join(chr(ord("一") + offset) for offset in range(letters))
    texts = [
        alphabet,
        *("".join(rng.choices(alphabet, k=n % 9 + 1)) for n in range(256)),
    ]
    bundles, _ = space.bundle(pa.array(texts), np.arange(len(texts)))
    np.testing.assert_array_equal(
        bundles, [compute_reference_profile(space, f" {text} ") for text in texts]
    )


def test_binding_depends_on_letter_order():
    forward_vector, reversed_vector = HypervectorSpace().bind(
        np.array([[97, 98, 99], [99, 98, 97]])
    )
    assert abs(forward_vector @ reversed_vector) < 0.1 * len(forward_vector)


def test_prototypes_and_cosine_scores_match_reference(spark):
    rng, space = Random(0), HypervectorSpace(256)
    rows = [
        (generate_text(rng, 20, lang), lang) for lang in ["abcd", "bcde", "cdef"] * 10
    ]
    vectors = np.array(
        [compute_reference_profile(space, f" {text[:-1]} ") for text, _ in rows]
    )
    sums = vectors.reshape(10, 3, -1).sum(axis=0)
    prototypes = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    cosines = vectors @ prototypes.T / np.linalg.norm(vectors, axis=1, keepdims=True)

    documents_df = spark.createDataFrame(rows, ["text", "lang"])
    profiles = fit_language_profiles(documents_df, space=space)
    predictions = identify_languages(documents_df, profiles).toPandas()
    np.testing.assert_allclose(profiles.prototypes, prototypes, atol=1e-6)
    np.testing.assert_allclose(predictions.score, cosines.max(axis=1), atol=1e-6)
    assert predictions.lang_pred.tolist() == [
        profiles.languages[i] for i in cosines.argmax(axis=1)
    ]


def test_predictions_are_accurate_on_held_out_documents(spark, small):
    predictions = language_predictions(spark, small).toPandas()
    held_out = predictions[predictions.held_out].merge(
        read_input(small, "documents").to_pandas()
    )
    assert 0.2 < len(held_out) / len(predictions) < 0.3
    assert (held_out.lang_pred == held_out.lang).mean() > 0.98
    assert predictions.score.between(0, 1).all()


def test_breaks_ties_alphabetically_and_scores_full_text(spark):
    examples = [
        ("abc abc", "y"),
        ("abc abc", "x"),
        ("привет мир", "ru"),
        ("123", "none"),
    ]
    profiles = fit_language_profiles(spark.createDataFrame(examples, ["text", "lang"]))
    texts = ["ABC abc", "abc " * 5000 + "привет мир " * 20_000]
    predictions = collect_sorted_rows(
        identify_languages(create_documents_df(spark, texts), profiles)
    )
    assert profiles.languages == ["ru", "x", "y"]
    assert [row[2] for row in predictions] == ["x", "ru"]
    assert predictions[0][3] == pytest.approx(1)


def test_edge_case_rows_without_letters_are_undetermined(odd_documents):
    result_df = identify_languages(odd_documents, fit_language_profiles(odd_documents))
    predictions = collect_sorted_rows(result_df.select("doc_id", "lang_pred", "score"))
    assert Counter(row[0] for row in predictions) == Counter(
        row[0] for row in make_edge_case_rows()
    )
    assert [row for row in predictions if row[1] not in ("de", "en")] == [
        (doc_id, "und", 0.0) for doc_id in (None, 0, 1, 2, 5)
    ]
    assert_extra_columns_preserved(result_df)


def test_empty_training_set_predicts_undetermined(odd_documents, no_documents):
    profiles = fit_language_profiles(no_documents)
    predictions_df = (
        identify_languages(odd_documents, profiles)
        .select("lang_pred", "score")
        .distinct()
    )
    assert collect_sorted_rows(predictions_df) == [("und", 0.0)]
    assert identify_languages(no_documents, profiles).collect() == []
