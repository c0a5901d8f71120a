"""Language identification with hyperdimensional computing.

Each letter maps to a random hypervector of +1 and -1. An n-gram is encoded by binding its letters:
each vector is rotated by the letter's distance from the end of the n-gram, and the results are
multiplied element-wise. A text is encoded by bundling (summing) its n-grams, and a language's
prototype is the bundle of all its training texts. A text is assigned to the prototype with the
highest cosine similarity (Joshi, Halseth and Kanerva, 2016).

Letter vectors are hashes of code points, so there is no alphabet to learn or distribute. Bundling
is additive, so training is a single pass in which each task emits one partial sum per language.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, posexplode

from foldwright.functions.expressions import alias_columns
from foldwright.llm.rows import wrap_rows, column, unwrap_rows
from foldwright.llm.texts import SLICE_BYTES, splitmix64, iter_row_slices, to_valid_utf8

UNDETERMINED = "und"

# Fits 8,192 languages at the default dimensions, more than the number of known spoken languages.
MAX_PROTOTYPE_BYTES = 64 * 2**20

_GRAMS_AT_ONCE = 512
_SPACE = ord(" ")


def _factorize_keys(keys: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Return ``(codes, uniques)`` for the keys, which must all be less than ``limit``."""
    if limit > 4 * len(keys):
        return pd.factorize(keys)
    seen = np.zeros(limit, bool)
    seen[keys] = True
    uniques = np.flatnonzero(seen)
    key_to_code = np.zeros(limit, np.min_scalar_type(len(uniques)))
    key_to_code[uniques] = np.arange(len(uniques))
    return key_to_code[keys], uniques


def _pack_pairs(
    high: np.ndarray, low: np.ndarray, num_high: int, num_low: int
) -> np.ndarray:
    """Pack pairs as ``high * num_low + low``, in int32 if they fit (faster to sort), else int64."""
    keys = high.astype(np.int32 if num_high * num_low < 2**31 else np.int64)
    keys *= num_low
    return np.add(keys, low, out=keys, dtype=keys.dtype, casting="unsafe")


def _encode_characters(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Normalize texts and encode their characters as integer symbols.

    Letters and combining marks are kept and lowercased. Each run of other characters collapses to
    one space (symbol 0), and every text starts and ends with a space.

    Returns:
        The symbols, the alphabet mapping symbols to code points, the row index of each symbol,
        and a mask of the rows that contain a letter.
    """
    lowered = pc.utf8_lower(texts).to_pylist()
    code_points = np.frombuffer(f" {'  '.join(lowered)} ".encode("utf-32-le"), "<u4")
    lengths = np.array([len(text) + 2 for text in lowered])
    starts = np.cumsum(lengths) - lengths
    seen = np.zeros(code_points.max() + 1, bool)
    seen[code_points] = True
    unique_points = np.flatnonzero(seen)
    categories = np.array(
        [unicodedata.category(chr(point))[0] for point in unique_points.tolist()]
    )
    marks = unique_points[categories == "M"]
    letters = unique_points[categories == "L"]
    alphabet = np.concatenate([[_SPACE], marks, letters])
    symbol_lookup = np.zeros(len(seen), np.min_scalar_type(len(alphabet)))
    symbol_lookup[alphabet] = np.arange(len(alphabet))

    symbols = symbol_lookup[code_points]
    mask = symbols != 0
    mask[1:] |= mask[:-1].copy()
    mask[starts] = True
    rows = np.repeat(
        np.arange(len(texts), dtype=np.min_scalar_type(len(texts))), lengths
    )
    return (
        symbols[mask],
        alphabet,
        rows[mask],
        np.maximum.reduceat(symbols, starts) > len(marks),
    )


def _encode_ngrams(
    symbols: np.ndarray, alphabet: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the id of the n-gram starting at each position, and the code points for each id."""
    gram_ids, grams = symbols, alphabet[:, None]
    for offset in range(1, n):
        keys = _pack_pairs(gram_ids[:-1], symbols[offset:], len(grams), len(alphabet))
        gram_ids, unique_keys = _factorize_keys(keys, len(grams) * len(alphabet))
        prefix_ids, last_symbols = np.divmod(unique_keys, len(alphabet))
        grams = np.column_stack([grams[prefix_ids], alphabet[last_symbols]])
    return gram_ids, grams


@dataclass(frozen=True)
class HypervectorSpace:
    """Text encoder with vector size ``dimensions`` (a multiple of 64) and n-gram length ``n``."""

    dimensions: int = 2048
    n: int = 3

    def __post_init__(self):
        if self.dimensions < 64 or self.dimensions % 64 or self.n < 1:
            raise ValueError(
                "dimensions must be a positive multiple of 64, and n positive"
            )

    def letter_bits(self, code_points: np.ndarray) -> np.ndarray:
        """Return each code point's pseudorandom bit vector, where a set bit represents -1."""
        lanes = np.arange(self.dimensions // 64, dtype=np.uint64) << 32
        hashes = splitmix64(code_points.astype(np.uint64)[:, None] | lanes).astype(
            "<u8"
        )
        return np.unpackbits(hashes.view(np.uint8), axis=1)

    def bind(self, grams: np.ndarray) -> np.ndarray:
        """Return the hypervector for each row of ``n`` code points."""
        bound = np.zeros((len(grams), self.dimensions // 8), np.uint8)
        for position, code_points in enumerate(grams.T):
            letters, inverse = np.unique(code_points, return_inverse=True)
            rotated = np.roll(self.letter_bits(letters), self.n - 1 - position, axis=1)
            # Multiplying signs is equivalent to XOR on their bits.
            bound ^= np.packbits(rotated, axis=1)[inverse]
        return (1 - 2 * np.unpackbits(bound, axis=1).view(np.int8)).astype(np.float32)

    def _add_grams(
        self,
        sums: np.ndarray,
        grams: np.ndarray,
        numbers: np.ndarray,
        owners: np.ndarray,
    ) -> None:
        """Add ``grams[numbers]`` as vectors to ``sums[owners]``, binding each n-gram only once."""
        pairs = _pack_pairs(owners, numbers, len(sums), len(grams))
        unique_pairs, counts = np.unique(pairs, return_counts=True)
        owners, numbers = np.divmod(unique_pairs, len(grams))
        # Order n-grams by the first row they occur in, so a block of rare ones touches few rows.
        codes, unique_ids = pd.factorize(numbers)
        blocks = (codes // _GRAMS_AT_ONCE).astype(
            np.min_scalar_type(len(grams) // _GRAMS_AT_ONCE)
        )
        by_block = np.split(
            np.argsort(blocks, kind="stable"), np.cumsum(np.bincount(blocks))[:-1]
        )
        for start, block in zip(range(0, len(grams), _GRAMS_AT_ONCE), by_block):
            vectors = self.bind(grams[unique_ids[start : start + _GRAMS_AT_ONCE]])
            row_codes, target_rows = _factorize_keys(owners[block], len(sums))
            weights = np.zeros((len(target_rows), len(vectors)), np.float32)
            weights[row_codes, codes[block] - start] = counts[block]
            sums[target_rows] += weights @ vectors

    def bundle(
        self, texts: pa.Array, groups: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the summed n-gram vectors per group, and a mask of texts that contain a letter.

        ``groups`` holds each text's zero-based group index. N-grams never cross text boundaries.
        """
        symbols, alphabet, rows, has_letter = _encode_characters(texts)
        discard_group = int(groups.max()) + 1
        groups = groups.astype(np.min_scalar_type(discard_group))
        total = np.zeros((discard_group + 1, self.dimensions))
        chunk_size = 2 * SLICE_BYTES
        for start in range(0, len(symbols) - self.n + 1, chunk_size):
            chunk = slice(start, start + chunk_size + self.n - 1)
            gram_ids, grams = _encode_ngrams(symbols[chunk], alphabet, self.n)
            start_rows = rows[chunk][: len(gram_ids)]
            end_rows = rows[chunk][self.n - 1 :]
            gram_groups = groups[start_rows]
            gram_groups[start_rows != end_rows] = discard_group
            # Per-chunk sums are integers small enough to be exact in float32.
            sums = np.zeros(total.shape, np.float32)
            self._add_grams(sums, grams, gram_ids, gram_groups)
            total += sums
        return total[:discard_group], has_letter


@dataclass(frozen=True)
class LanguageProfiles:
    """Fitted ``languages``, sorted by code point, and their L2-normalized ``prototypes``."""

    space: HypervectorSpace
    languages: list[str]
    prototypes: np.ndarray

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's nearest language and its cosine similarity, clipped to [0, 1]."""
        vectors, has_letter = self.space.bundle(texts, np.arange(len(texts)))
        nearest = np.zeros(len(texts), np.int64)
        scores = np.zeros(len(texts))
        if self.languages:
            similarities = _l2_normalize(vectors) @ self.prototypes.T
            nearest = np.where(has_letter, similarities.argmax(axis=1) + 1, 0)
            scores = np.where(
                has_letter, similarities.max(axis=1).clip(0, 1).round(9), 0.0
            )
        labels = pa.array([UNDETERMINED, *self.languages]).take(nearest)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["language", "score"]
        )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1.0)


def _text_slices(texts: pa.Array, max_rows: int = 1024) -> Iterator[slice]:
    """Yield row slices that limit both the input text size and the number of output vectors."""
    for rows in iter_row_slices(texts):
        for start in range(rows.start, rows.stop, max_rows):
            yield slice(start, min(start + max_rows, rows.stop))


def fit_language_profiles(
    documents: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    space: HypervectorSpace = HypervectorSpace(),
) -> LanguageProfiles:
    """Fit one prototype per language by bundling all of its texts, without truncation.

    Rows with a null language or no letters are ignored; duplicate rows each count. Empty input
    yields profiles with no languages.

    Raises:
        ValueError: If the prototypes for all labels would exceed ``MAX_PROTOTYPE_BYTES``. The
            size is limited because the profiles are sent to every task.
    """
    training_df = documents.select(
        *alias_columns(text=to_valid_utf8(column(text_column))),
        column(language_column).cast("string").alias("language"),
    ).where("language IS NOT NULL")
    num_labels = training_df.select("language").distinct().count()
    if num_labels * space.dimensions * 4 > MAX_PROTOTYPE_BYTES:
        raise ValueError(
            f"{language_column} has {num_labels} values; they cannot all be languages"
        )

    def bundle_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for rows in _text_slices(batch["text"]):
                encoded_labels = batch["language"][rows].dictionary_encode()
                bundles, _ = space.bundle(
                    batch["text"][rows], encoded_labels.indices.to_numpy()
                )
                for language, bundle in zip(
                    encoded_labels.dictionary.to_pylist(), bundles
                ):
                    totals[language] = totals.get(language, 0) + bundle.astype(np.int64)
        if totals:
            yield pa.record_batch(
                {"language": list(totals), "bundle": list(totals.values())}
            )

    bundle_table = (
        training_df.where(col("text").rlike(r"\p{L}"))
        .mapInArrow(bundle_partition, "language string, bundle array<long>")
        .select("language", posexplode("bundle").alias("dimension", "value"))
        .groupBy("language", "dimension")
        .agg(F.sum("value").alias("value"))
        .groupBy("language")
        .agg(
            *alias_columns(
                bundle="array_sort(collect_list(struct(dimension, value))).value"
            )
        )
        .toArrow()
        .sort_by("language")
    )
    bundles = (
        pc.list_flatten(bundle_table["bundle"]).to_numpy().reshape(-1, space.dimensions)
    )
    prototypes = _l2_normalize(bundles.astype(np.float64)).astype(np.float32)
    return LanguageProfiles(space, bundle_table["language"].to_pylist(), prototypes)


def identify_languages(
    documents: DataFrame, profiles: LanguageProfiles, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its cosine similarity ``score``, based only on each row's full text.

    Null texts and texts with no letters are labeled ``und`` with score 0, as are all texts if the
    profiles contain no languages. Ties go to the language that sorts first. Duplicate rows are
    preserved, and empty input yields an empty result.
    """

    def predict_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [profiles.identify(texts[rows]) for rows in _text_slices(texts)]
        )

    predict_udf = arrow_udf(predict_batch, "language string, score double")
    scored_df = wrap_rows(
        documents, verdict=predict_udf(to_valid_utf8(column(text_column)))
    )
    return unwrap_rows(
        scored_df, {"lang_pred": col("verdict.language"), "score": col("verdict.score")}
    )
