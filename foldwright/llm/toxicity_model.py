"""Toxicity classifier over word and character embeddings in overlapping windows.

Each word's input is its word embedding concatenated with the sum of its character n-gram
embeddings, so the model generalises to unseen inflections and spellings of known words. Both come
from hashed embedding tables, so no word or n-gram is out of vocabulary. The network scores every
window of a text, and the text's score is the maximum over its windows.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from foldwright.llm.recurrent import Weights, forward, sigmoid
from foldwright.llm.texts import (
    dictionary_encode_words,
    sliding_uint64_windows,
    ranks_within_groups,
    splitmix64,
)

# In UTF-8 bytes, including the boundary markers at both ends of a word.
NGRAM_LENGTHS = (4, 5, 6, 8)

# Table rows summed per word embedding, so one hash collision cannot make two words identical.
WORD_ROWS = 4

# For words with more n-grams than this, the n-gram sum is scaled down to the weight of this many.
FULL_NGRAMS = 64

_WINDOW_BATCH_SIZE = 512
_WORD_BATCH_SIZE = 4096
_BYTE_MASKS = np.array([256**size - 1 for size in range(9)], np.uint64)
_WORD_BREAKS = bytes(
    byte if byte >= 128 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)


@dataclass(frozen=True)
class ToxicitySettings:
    """Model and training hyperparameters.

    Attributes:
        window, stride: window length and distance between window starts, in words.
        hidden: hidden units per direction.
        dimensions: size of both the word embedding and the character n-gram embedding.
        table_bits: the word and n-gram embedding tables each have ``2 ** table_bits`` rows.
        passes, steps, batch, rate: each pass reselects the training windows and runs ``steps``
            Adam updates with batch size ``batch``. The learning rate decays from pass to pass.
    """

    window: int = 32
    stride: int = 24
    hidden: int = 8
    dimensions: int = 4
    table_bits: int = 18
    passes: int = 3
    steps: int = 100
    batch: int = 128
    rate: float = 0.02
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.stride <= self.window:
            raise ValueError(
                "the stride must be positive and leave no word between windows"
            )


class Corpus(NamedTuple):
    """Dictionary-encoded texts: distinct ``words``, word ``codes`` and text offsets ``bounds``."""

    words: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Corpus":
        """Lowercase the texts and split them on ASCII whitespace and punctuation."""
        lowercased = pc.utf8_lower(texts).cast(pa.binary()).to_pylist()
        normalized = pa.array(
            [text.translate(_WORD_BREAKS) for text in lowercased], pa.binary()
        )
        return cls(*dictionary_encode_words(normalized.view(pa.string())))

    def windows(self, settings: ToxicitySettings) -> tuple[np.ndarray, np.ndarray]:
        """Return (start, end) windows covering all words, and each text's first window index.

        Every text has at least one window. A long text's last window is shifted back to be full.
        """
        overflow = np.maximum(np.diff(self.bounds) - settings.window, 0)
        counts = 1 - (-overflow // settings.stride)
        text_indices = np.repeat(np.arange(len(counts)), counts)
        starts = self.bounds[text_indices] + np.minimum(
            ranks_within_groups(counts) * settings.stride, overflow[text_indices]
        )
        ends = np.minimum(starts + settings.window, self.bounds[text_indices + 1])
        return np.column_stack([starts, ends]), np.cumsum(counts) - counts

    def codes_in(self, windows: np.ndarray, length: int) -> np.ndarray:
        """Return word codes of shape ``(length, len(windows))``, padded with ``len(words)``."""
        positions = windows[:, 0] + np.arange(length)[:, None]
        in_window = positions < windows[:, 1]
        codes = np.full(positions.shape, len(self.words))
        codes[in_window] = self.codes[positions[in_window]]
        return codes


def hash_to_buckets(hashes: np.ndarray, table_bits: int) -> np.ndarray:
    """Map each 64-bit value to one of ``2 ** table_bits`` buckets."""
    return (
        hashes * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - table_bits)
    ).astype(np.int32)


def character_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all byte n-grams packed as integers, in word order, and the count per word.

    If a word is too short for any n-gram, the word with its boundary markers is its only n-gram.
    """
    delimited = pc.binary_join_element_wise("<", words, ">", "")
    lengths = pc.binary_length(delimited).to_numpy()
    starts = np.cumsum(lengths) - lengths
    remaining = np.repeat(lengths, lengths) - ranks_within_groups(lengths)
    byte_windows = sliding_uint64_windows(
        delimited.buffers()[2].to_pybytes()[: len(remaining)]
    )
    masked_windows = byte_windows & _BYTE_MASKS[np.minimum(remaining, 8)]
    is_valid = remaining[:, None] >= NGRAM_LENGTHS
    is_valid[starts, 0] = True
    counts = np.maximum((lengths[:, None] + 1 - NGRAM_LENGTHS).clip(0).sum(axis=1), 1)
    return (masked_windows[:, None] & _BYTE_MASKS[list(NGRAM_LENGTHS)])[
        is_valid
    ], counts


class Spelling(NamedTuple):
    """Embedding table indices for a sequence of words.

    Attributes:
        own: each word's rows in the word embedding table.
        grams: rows in the n-gram embedding table, flattened across words.
        counts, starts: each word's n-gram count and offset into ``grams``.
    """

    own: np.ndarray
    grams: np.ndarray
    counts: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, table_bits: int) -> "Spelling":
        """Hash the words and their n-grams to table indices. ``words`` must not be empty."""
        word_bytes = words.view(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64, len(words))
        salted_hashes = splitmix64(
            hashes[:, None] ^ np.arange(WORD_ROWS, dtype=np.uint64)
        )
        ngram_buckets, counts = [], []
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            ngrams, batch_counts = character_ngrams(
                words[start : start + _WORD_BATCH_SIZE]
            )
            ngram_buckets.append(hash_to_buckets(ngrams, table_bits))
            counts.append(batch_counts)
        counts = np.concatenate(counts)
        return cls(
            hash_to_buckets(salted_hashes, table_bits),
            np.concatenate(ngram_buckets),
            counts,
            np.cumsum(counts) - counts,
        )

    def take(self, word_indices: np.ndarray) -> "Spelling":
        """Return the embedding table indices of the selected words."""
        counts = self.counts[word_indices]
        ngram_buckets = self.grams[
            np.repeat(self.starts[word_indices], counts) + ranks_within_groups(counts)
        ]
        return Spelling(
            self.own[word_indices], ngram_buckets, counts, np.cumsum(counts) - counts
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network and its two fixed-size embedding tables (8 MB by default)."""

    settings: ToxicitySettings
    weights: Weights

    def vectors(self, spelling: Spelling) -> np.ndarray:
        """Return each word's input embedding, followed by a zero row for padding."""
        dim = self.settings.dimensions
        embeddings = np.zeros((len(spelling.own) + 1, 2 * dim), np.float32)
        embeddings[:-1, :dim] = (
            self.weights["own"].take(spelling.own.T, axis=0).sum(axis=0)
        )
        for start in range(0, len(spelling.own), _WORD_BATCH_SIZE):
            word_slice = slice(start, min(start + _WORD_BATCH_SIZE, len(spelling.own)))
            offsets = spelling.starts[word_slice]
            ngram_buckets = spelling.grams[
                offsets[0] : offsets[-1] + spelling.counts[word_slice][-1]
            ]
            ngram_embeddings = self.weights["grams"].take(ngram_buckets, axis=0)
            embeddings[word_slice, dim:] = np.add.reduceat(
                ngram_embeddings, offsets - offsets[0]
            )
        embeddings[:-1, dim:] *= np.minimum(FULL_NGRAMS / spelling.counts, 1)[:, None]
        return embeddings

    def window_logits(
        self, corpus: Corpus, embeddings: np.ndarray, windows: np.ndarray
    ) -> np.ndarray:
        """Compute the network's logit for each window."""
        logits = []
        for start in range(0, len(windows), _WINDOW_BATCH_SIZE):
            codes = corpus.codes_in(
                windows[start : start + _WINDOW_BATCH_SIZE], self.settings.window
            )
            inputs = embeddings.take(codes, axis=0).mT
            logits.append(forward(self.weights, inputs, codes < len(corpus.words))[0])
        return np.concatenate(logits)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic, or 0 for texts with no words."""
        corpus = Corpus.of(texts)
        if not len(corpus.codes):
            return np.zeros(len(texts))
        windows, window_offsets = corpus.windows(self.settings)
        embeddings = self.vectors(Spelling.of(corpus.words, self.settings.table_bits))
        max_logits = np.maximum.reduceat(
            self.window_logits(corpus, embeddings, windows), window_offsets
        )
        return np.where(
            np.diff(corpus.bounds) > 0, sigmoid(max_logits.astype(np.float64)), 0.0
        )
