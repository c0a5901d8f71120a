"""Train the toxicity network on a sample of labelled texts using NumPy.

Labels apply to whole texts, although only a few words may be toxic (multiple-instance learning).
Each epoch therefore samples windows from every text, weighted by their predicted odds, and trains
on them with the text's label. Windows are randomly shifted and cropped around the word most likely
to be toxic. For non-toxic texts, this amounts to hard negative mining.

Instead of using pretrained embeddings, one dimension of each embedding is first warmed up on
individual words. All embedding dimensions are then trained jointly with the network.
"""

import numpy as np
import pyarrow as pa

from foldwright.llm.recurrent import (
    Adam,
    forward,
    compute_gradients,
    init_weights,
    sigmoid,
)
from foldwright.llm.toxicity_model import (
    WORD_ROWS,
    Corpus,
    Spelling,
    ToxicityModel,
    ToxicitySettings,
)

# Fraction of training windows that are randomly truncated.
SHORT_WINDOW_FRACTION = 0.25

# Candidate words sampled per text in each epoch, and the inverse temperature used to sample them.
NUM_CANDIDATE_WORDS = 8
SHARPNESS = 4.0

# Input noise masks small embedding differences that could be used to memorise individual examples.
INPUT_NOISE = 0.1

# Standard deviation of the initial word embeddings.
INIT_SCALE = 0.04

# A word has about 20 n-grams, so their initial values and learning rate are scaled by this factor.
NGRAM_SHARE = 0.1

# Warm-up step count and L1 penalty, given as the log odds against a gradient arising by chance.
WARM_UP_STEPS = 12
WARM_UP_PENALTY = 5.0

# Embeddings use Adagrad. The denominator floor keeps rarely updated rows from overfitting.
EMBEDDING_LEARNING_RATE = 0.5
ADAGRAD_FLOOR = 0.02


def _warm_up_embeddings(
    model: ToxicityModel, corpus: Corpus, spelling: Spelling, labels: np.ndarray
) -> None:
    """Fit the first embedding dimension so that individual words predict their text's label.

    Uses logistic regression with proximal gradient descent, counting each word once per text.
    """
    vocab_size = len(corpus.words)
    table_size = 2**model.settings.table_bits
    counts_by_label = np.zeros((2, vocab_size), np.float32)
    for label, token_ids in zip(labels, np.split(corpus.codes, corpus.bounds[1:-1])):
        counts_by_label[label, token_ids] += 1
    toxic_counts = counts_by_label[1]
    total_counts = counts_by_label.sum(axis=0)
    base_rate = (toxic_counts.sum() + 1) / (total_counts.sum() + 2)
    prior = np.log(base_rate / (1 - base_rate))

    def sum_by_bucket(values: np.ndarray) -> np.ndarray:
        sums = np.zeros((2, table_size), np.float32)
        np.add.at(sums[0], spelling.own.ravel(), np.repeat(values, WORD_ROWS))
        np.add.at(sums[1], spelling.grams, np.repeat(values, spelling.counts))
        return sums

    bucket_counts = sum_by_bucket(total_counts)
    noise_bound = np.sqrt(
        2 * WARM_UP_PENALTY * bucket_counts * base_rate * (1 - base_rate)
    )
    penalty = noise_bound + WARM_UP_PENALTY * abs(1 - 2 * base_rate) / 3
    weights = np.zeros((2, table_size), np.float32)
    step_sizes = 1 / (2 * bucket_counts + 1)
    for _ in range(WARM_UP_STEPS):
        ngram_logits = np.add.reduceat(weights[1].take(spelling.grams), spelling.starts)
        logits = prior + weights[0].take(spelling.own).sum(axis=1) + ngram_logits
        errors = total_counts * sigmoid(logits) - toxic_counts
        weights = np.maximum(
            weights - step_sizes * (sum_by_bucket(errors) + penalty), 0
        )
    model.weights["own"][:, 0] += weights[0]
    model.weights["grams"][:, 0] += weights[1]


def _sample_candidate_words(
    model: ToxicityModel,
    corpus: Corpus,
    embeddings: np.ndarray,
    is_trained: bool,
    rng: np.random.Generator,
) -> np.ndarray:
    """Return a row of candidate toxic word positions per text, sampling windows by their odds.

    Until the network has been trained, windows are scored by the warmed-up embedding dimension.
    """
    windows, offsets = corpus.windows(model.settings)
    word_scores = embeddings[:, :: model.settings.dimensions].sum(axis=1)
    word_scores[-1] = -1e9
    step_scores = (
        SHARPNESS * word_scores[corpus.codes_in(windows, model.settings.window)]
    )
    logits = (
        model.window_logits(corpus, embeddings, windows)
        if is_trained
        else step_scores.max(axis=0)
    )
    noisy_logits = logits[:, None] + rng.gumbel(
        size=(len(windows), NUM_CANDIDATE_WORDS)
    )
    sampled = offsets[:, None] + [
        group.argmax(axis=0) for group in np.split(noisy_logits, offsets[1:])
    ]
    scores = step_scores[:, sampled]
    return windows[sampled, 0] + (scores + rng.gumbel(size=scores.shape)).argmax(axis=0)


def _sample_windows_around(
    positions: np.ndarray,
    text_bounds: np.ndarray,
    max_length: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample a randomly offset window around each position; some are cut to mimic short texts."""
    scale = np.where(
        rng.random(len(positions)) < SHORT_WINDOW_FRACTION,
        rng.random(len(positions)) ** 2,
        1,
    )
    lengths = np.maximum(scale * max_length, 1).astype(np.int64)
    text_starts, text_ends = text_bounds.T
    starts = np.maximum(
        np.minimum(positions - rng.integers(lengths), text_ends - lengths), text_starts
    )
    return np.column_stack([starts, np.minimum(starts + lengths, text_ends)])


class _SparseAdagrad:
    """Adagrad optimiser that updates only the embedding table rows used by a batch."""

    def __init__(self, table: np.ndarray):
        self._table = table
        self._squares = np.zeros(len(table), np.float32)

    def step(self, indices: np.ndarray, grads: np.ndarray, rate: float) -> None:
        """Apply one update to the given rows, summing the gradients of duplicate indices."""
        rows, inverse = np.unique(indices, return_inverse=True)
        row_grads = _scatter_add_rows(inverse, grads, len(rows))
        self._squares[rows] += (row_grads**2).sum(axis=1)
        self._table[rows] -= (
            rate * row_grads / (np.sqrt(self._squares[rows, None]) + ADAGRAD_FLOOR)
        )


def _scatter_add_rows(
    indices: np.ndarray, values: np.ndarray, num_rows: int
) -> np.ndarray:
    sums = [np.bincount(indices, column, num_rows) for column in values.T]
    return np.stack(sums, axis=1, dtype=np.float32)


def train_network(
    texts: pa.Array,
    labels: np.ndarray,
    toxic_fraction: float,
    settings: ToxicitySettings,
) -> ToxicityModel:
    """Train the network on texts labelled 0 or 1. Requires at least one text of each class.

    Batches are class-balanced. ``toxic_fraction``, the fraction of toxic texts in the population
    that was sampled, is used to correct the bias so that scores remain calibrated probabilities.
    """
    rng = np.random.default_rng(settings.seed)
    corpus = Corpus.of(texts)
    spelling = Spelling.of(corpus.words, settings.table_bits)
    text_bounds = np.column_stack([corpus.bounds[:-1], corpus.bounds[1:]])
    ids_by_label = [np.flatnonzero(labels == label) for label in (0, 1)]

    network = init_weights(2 * settings.dimensions, settings.hidden, rng)
    shape = (2, 2**settings.table_bits, settings.dimensions)
    word_table, ngram_table = INIT_SCALE * rng.standard_normal(shape, np.float32)
    ngram_table *= NGRAM_SHARE
    model = ToxicityModel(settings, network | {"own": word_table, "grams": ngram_table})
    _warm_up_embeddings(model, corpus, spelling, labels)
    optimiser, word_optimiser, ngram_optimiser = Adam(network), *map(
        _SparseAdagrad, (word_table, ngram_table)
    )

    for epoch in range(settings.passes):
        candidates = _sample_candidate_words(
            model, corpus, model.vectors(spelling), epoch > 0, rng
        )
        decay = 1 - epoch / settings.passes
        for _ in range(settings.steps):
            text_ids = np.concatenate(
                [rng.choice(ids, settings.batch // 2) for ids in ids_by_label]
            )
            positions = candidates[
                text_ids, rng.integers(NUM_CANDIDATE_WORDS, size=len(text_ids))
            ]
            windows = _sample_windows_around(
                positions, text_bounds[text_ids], settings.window, rng
            )
            token_ids = corpus.codes_in(windows, settings.window)
            unique_ids, inverse = np.unique(token_ids, return_inverse=True)
            batch_spelling = spelling.take(unique_ids[unique_ids < len(corpus.words)])

            inputs = model.vectors(batch_spelling)[inverse].mT
            inputs = inputs + INPUT_NOISE * rng.standard_normal(
                inputs.shape, np.float32
            )
            logits, trace = forward(
                network, inputs, token_ids < len(corpus.words), traced=True
            )
            d_logits = (sigmoid(logits) - labels[text_ids]).astype(np.float32) / len(
                text_ids
            )
            grads, d_inputs = compute_gradients(network, trace, d_logits)
            d_tokens = d_inputs.mT.reshape(token_ids.size, -1)
            d_embeddings = _scatter_add_rows(inverse.ravel(), d_tokens, len(unique_ids))
            d_words, d_ngrams = np.hsplit(d_embeddings[: len(batch_spelling.own)], 2)

            optimiser.step(grads, settings.rate * decay)
            d_words = np.repeat(d_words, WORD_ROWS, axis=0)
            word_optimiser.step(
                batch_spelling.own.ravel(),
                d_words,
                EMBEDDING_LEARNING_RATE / WORD_ROWS * decay,
            )
            d_ngrams = np.repeat(d_ngrams, batch_spelling.counts, axis=0)
            ngram_optimiser.step(
                batch_spelling.grams,
                d_ngrams,
                EMBEDDING_LEARNING_RATE * NGRAM_SHARE * decay,
            )

    network["bias"] += np.log(toxic_fraction / (1 - toxic_fraction))
    return model
