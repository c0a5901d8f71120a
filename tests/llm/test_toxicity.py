"""Tests for the toxicity model's gradients, held-out accuracy and window coverage.

The toxic words are synthetic.
"""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh3_64_intdigest

from foldwright.llm import toxicity
from foldwright.llm.queries import toxicity_scores
from foldwright.llm.recurrent import forward, compute_gradients, init_weights
from foldwright.llm.texts import splitmix64
from foldwright.llm.toxicity import drop_toxic, fit_toxicity_model, with_toxicity
from foldwright.llm.toxicity_model import (
    NGRAM_LENGTHS,
    WORD_ROWS,
    Corpus,
    ToxicitySettings,
)
from foldwright.llm.toxicity_training import train_network
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import compute_roc_auc, read_input, collect_sorted_rows

TOXIC_WORDS = ["zorkum", "zorkumer", "zorkumish", "zorkumy", "vuxy"]


@pytest.fixture(scope="module")
def examples(spark):
    rng = Random(0)
    texts = [
        " ".join(
            [
                generate_text(rng, rng.randint(1, 60)),
                rng.choice(TOXIC_WORDS) * (n % 5 == 0),
            ]
            * 2
        )
        for n in range(400)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (0, 1),
        (1, None),
        (2, 7),
        (None, 1),
    ]
    return create_documents_df(spark, texts), spark.createDataFrame(
        labels, "doc_id long, toxic int"
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_toxicity_model(*examples)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: value.astype(float) for name, value in init_weights(3, 4, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 6))
    output_grad = rng.normal(size=6)
    mask = np.arange(5)[:, None] < [5, 5, 4, 3, 2, 1]
    weight_grads, input_grad = compute_gradients(
        weights, forward(weights, inputs, mask, traced=True)[1], output_grad
    )
    for values, grad in [
        (inputs, input_grad),
        *((weights[name], weight_grads[name]) for name in weights),
    ]:
        perturbation = 1e-6 * rng.normal(size=values.shape)
        baseline = forward(weights, inputs, mask)[0] @ output_grad
        values += perturbation
        delta = forward(weights, inputs, mask)[0] @ output_grad - baseline
        assert delta == pytest.approx((grad * perturbation).sum(), rel=1e-3)


def test_windows_overlap_and_cover_every_word():
    corpus = Corpus.of(pa.array(["", "a b", "w " * 11]))
    windows, window_offsets = corpus.windows(ToxicitySettings(window=4, stride=3))
    assert windows.tolist() == [[0, 0], [0, 2], [2, 6], [5, 9], [8, 12], [9, 13]]
    assert window_offsets.tolist() == [0, 1, 2]


def compute_reference_embedding(model, word: str) -> np.ndarray:
    def hash_to_row(key: int) -> int:
        return key * 0x9E3779B97F4A7C15 % 2**64 >> 64 - model.settings.table_bits

    delimited = f"<{word}>".encode()
    ngrams = [
        delimited[start : start + n]
        for n in NGRAM_LENGTHS
        for start in range(len(delimited) - n + 1)
    ]
    ngram_rows = [
        hash_to_row(int.from_bytes(ngram, "little")) for ngram in ngrams or [delimited]
    ]
    salted_hashes = np.array(
        [xxh3_64_intdigest(word) ^ salt for salt in range(WORD_ROWS)], np.uint64
    )
    word_embedding = model.weights["own"][
        list(map(hash_to_row, splitmix64(salted_hashes).tolist()))
    ].sum(axis=0)
    return np.concatenate(
        [word_embedding, model.weights["grams"][ngram_rows].sum(axis=0)], dtype=float
    )


def compute_reference_hidden_states(
    weights, direction: int, inputs: list[np.ndarray]
) -> list[np.ndarray]:
    states = [np.zeros(weights["recurrent"].shape[2])]
    for vector in inputs:
        input_projection = (
            weights["input"][direction] @ vector + weights["gate_bias"][direction, :, 0]
        )
        input_terms, hidden_terms = np.split(input_projection, 3), np.split(
            weights["recurrent"][direction] @ states[-1], 3
        )
        reset, update = (
            1 / (1 + np.exp(-input_terms[gate] - hidden_terms[gate])) for gate in (0, 1)
        )
        states.append(
            update * states[-1]
            + (1 - update) * np.tanh(input_terms[2] + reset * hidden_terms[2])
        )
    return states[1:]


def compute_reference_score(model, text: str) -> float:
    weights = model.weights
    window_size = model.settings.window
    logits = []
    inputs = [compute_reference_embedding(model, word) for word in text.split()]
    last_start = max(len(inputs) - window_size, 0)
    for start in [*range(0, last_start, model.settings.stride), last_start]:
        window = inputs[start : start + window_size]
        padded = window + [0 * window[0]] * (window_size - len(window))
        bidirectional_states = (
            compute_reference_hidden_states(weights, 0, padded),
            compute_reference_hidden_states(weights, 1, padded[::-1])[::-1],
        )
        outputs = np.hstack(bidirectional_states)[: len(window)]
        attention = np.exp(outputs @ weights["attention"])
        logits.append(attention @ outputs @ weights["readout"] / attention.sum())
    return 1 / (1 + np.exp(-max(logits) - weights["bias"][0]))


def test_scores_match_reference_implementation(model):
    rng = Random(4)
    texts = [
        f"é {generate_text(rng, n)[:-1]} {rng.choice(['a', *TOXIC_WORDS])}"
        for n in (1, 30, 31, 200)
    ]
    texts += [generate_text(rng, n)[:-1] for n in (1, 57, 300)]
    expected = [compute_reference_score(model, text) for text in texts]
    np.testing.assert_allclose(model.score(pa.array(texts)), expected, rtol=1e-3)
    assert all(
        compute_reference_embedding(model, word).all()
        for word in generate_text(rng, 200, "klmnopq").split()
    )


def test_learns_label_that_depends_only_on_word_order():
    rng = Random(5)
    labels = np.arange(2400) % 2
    texts = []
    for label in labels:
        words = generate_text(rng, 20).split()
        words.insert(rng.randrange(20), ["dog bites man", "man bites dog"][label])
        texts.append(" ".join(words))
    trained_model = train_network(
        pa.array(texts[:2000]), labels[:2000], 0.5, ToxicitySettings()
    )
    assert (
        (trained_model.score(pa.array(texts[2000:])) > 0.5) == labels[2000:]
    ).mean() > 0.95


def test_detects_single_toxic_word_anywhere_in_long_text(model):
    words = generate_text(Random(1), 5000).split()
    positions = [0, 23, 24, 31, 32, 2500, 5000]
    toxic_texts = [
        " ".join([*words[:pos], "ZORKUM!", *words[pos:]]) for pos in positions
    ]
    clean_score, *toxic_scores = model.score(
        pa.array([" ".join(words), *toxic_texts, "vuxy", "so zorkumest"])
    )
    assert clean_score < toxicity.TOXICITY_THRESHOLD <= min(toxic_scores)


def test_learns_stem_from_inflections_in_two_texts():
    rng = Random(3)

    def make_toxic_text(toxic_words: list[str]) -> str:
        return " ".join(f"{generate_text(rng, 12)} {word}" for word in toxic_words)

    def make_inflected_text() -> str:
        return make_toxic_text([f"quonzy{generate_text(rng, 1)}" for _ in range(6)])

    toxic_texts = [
        make_inflected_text(),
        make_inflected_text(),
        *(make_toxic_text(["zorkum"] * 2) for _ in range(28)),
    ]
    texts = pa.array([*toxic_texts, *(generate_text(rng, 70) for _ in range(170))])
    trained_model = train_network(
        texts, (np.arange(200) < 30).astype(int), 0.15, ToxicitySettings()
    )
    clean_score, toxic_score = trained_model.score(
        pa.array([generate_text(rng, 500), make_inflected_text()])
    )
    assert clean_score < toxicity.TOXICITY_THRESHOLD <= toxic_score


def test_training_sample_is_bounded_and_independent_of_partitioning(
    examples, monkeypatch
):
    monkeypatch.setattr(
        toxicity, "train_network", lambda texts, labels, *_: (texts, labels)
    )
    limits = {"max_texts_per_label": 30, "max_bytes_per_label": 8000}
    texts, labels = fit_toxicity_model(*examples, **limits)
    assert np.bincount(labels).max() <= 30
    assert np.bincount(labels, [len(text) for text in texts.to_pylist()]).max() <= 8000
    assert (
        fit_toxicity_model(examples[0].repartition(3), examples[1], **limits)[0]
        == texts
    )


def test_classifies_held_out_documents_accurately(spark, medium):
    scores = toxicity_scores(spark, medium).toPandas()
    held_out = scores[scores.held_out].merge(read_input(medium, "labels").to_pandas())
    assert len(scores) == len(read_input(medium, "documents"))
    assert compute_roc_auc(held_out.toxic, held_out.score) > 0.9
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.85
    assert held_out.predicted[held_out.toxic == 0].mean() < 0.02


def test_edge_case_rows_are_scored_and_retained(odd_documents, model):
    scored_df = with_toxicity(odd_documents, model)
    scores = collect_sorted_rows(scored_df.select("doc_id", "score"))
    assert [score for doc_id, score in scores if doc_id in (0, 1, 2)] == [0, 0, 0]
    assert (
        drop_toxic(odd_documents, model).count()
        == len(scores)
        == len(make_edge_case_rows())
    )
    assert_extra_columns_preserved(scored_df)


def test_score_is_constant_when_a_class_is_missing(
    examples, odd_documents, no_documents, model
):
    assert fit_toxicity_model(no_documents, examples[1]) == 0
    toxic_only_model = fit_toxicity_model(odd_documents, examples[1].where("toxic = 1"))
    assert drop_toxic(odd_documents, toxic_only_model).isEmpty()
    assert with_toxicity(no_documents, model).collect() == []
