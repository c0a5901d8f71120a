"""Order MinHash: locality-sensitive document fingerprints for edit distance.

Standard MinHash treats a text as a set, so it ignores both repetition and reordering. Order MinHash
(Marçais, DeBlasio, Pandey and Kingsford, 2019) numbers the occurrences of each k-mer so that
repeats count. For each of many random permutations, it takes the few lowest-ranked elements, sorts
them by text position and hashes the resulting tuple. Two texts match on a tuple only if they
contain its elements in the same order.

Ranking every element for every tuple would take one pass per tuple. Instead, each element visits
the tuples in its own random order, one per time step, starting at a random offset. Its arrival time
is its rank for that tuple. Only early arrivals can rank lowest, so later ones are never computed.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from foldwright.llm.rows import column
from foldwright.llm.texts import (
    batched_udf,
    sliding_uint64_windows,
    splitmix64,
    to_utf8_bytes,
)

_LOW_32_BIT_MASK = np.uint64(2**32 - 1)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class OrderMinHash:
    """Order MinHash parameters. Fingerprints are comparable only if their parameters match.

    Attributes:
        k: K-mer length in UTF-8 bytes, from 1 to 8. A shorter text is padded to a single k-mer.
        tuple_length: Number of k-mers per tuple. Longer tuples penalize edits and reordering more.
        tuples: Number of four-byte tuple hashes per fingerprint. Must be a power of two.
    """

    k: int = 8
    tuple_length: int = 2
    tuples: int = 64

    def __post_init__(self):
        if (
            not 1 <= self.k <= 8
            or self.tuple_length < 1
            or max(self.tuples, 0).bit_count() != 1
        ):
            raise ValueError(
                "k must be 1 to 8, tuple_length positive and tuples a power of two"
            )

    def elements(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the packed k-mers and their positions in the text.

        Each element holds the hash in its high 32 bits and the occurrence number in its low 32.
        """
        padded = text.ljust(self.k, b"\xff")
        kmers = sliding_uint64_windows(padded)[: len(padded) - self.k + 1]
        hashes = (kmers & np.uint64(256**self.k - 1)) * _MULTIPLIER
        index = np.arange(len(kmers), dtype=np.uint64)
        sort_keys = hashes & ~_LOW_32_BIT_MASK | index
        sort_keys.sort()
        hashes = sort_keys & ~_LOW_32_BIT_MASK
        run_starts = index.copy()
        run_starts[1:] *= hashes[1:] != hashes[:-1]
        return (
            hashes | (index - np.maximum.accumulate(run_starts)),
            sort_keys & _LOW_32_BIT_MASK,
        )

    def arrivals(self, elements: np.ndarray, cutoff: float) -> tuple[np.ndarray, ...]:
        """Return the element index, tuple index and time of every arrival before ``cutoff``."""
        hashes = splitmix64(elements)
        full_steps, fraction = divmod(cutoff, 1)
        partial_idx = np.flatnonzero(hashes < np.uint64(int(fraction * 2**64)))
        element_idx = np.concatenate(
            [np.tile(np.arange(len(elements)), int(full_steps)), partial_idx]
        )
        step = np.minimum(
            np.arange(len(element_idx)) // len(elements), int(full_steps)
        ).astype(np.uint64)
        draws = hashes[element_idx]
        # The tuple count is a power of two, so an odd stride visits each tuple exactly once.
        tuple_idx = (draws + step * (draws >> 16 | 1)) & np.uint64(self.tuples - 1)
        return element_idx, tuple_idx.astype(np.int64), step + draws / 2.0**64

    def sketch(self, text: bytes) -> bytes:
        """Compute the fingerprint of a single text."""
        elements, positions = self.elements(text)
        length = min(self.tuple_length, len(elements))
        cutoff = self.tuples * (length + 4 * math.sqrt(length) + 2) / len(elements)
        while True:
            element_idx, tuple_idx, times = self.arrivals(
                elements, min(cutoff, self.tuples)
            )
            arrival_counts = np.bincount(tuple_idx, minlength=self.tuples)
            if arrival_counts.min() >= length:
                break
            cutoff *= 2
        earliest = (np.cumsum(arrival_counts) - arrival_counts)[:, None] + np.arange(
            length
        )
        selected = element_idx[np.lexsort((times, tuple_idx))[earliest]]
        in_text_order = np.take_along_axis(
            selected, positions[selected].argsort(axis=1), axis=1
        )
        hashes = np.zeros(self.tuples, np.uint64)
        for kmers in (elements[in_text_order] >> 32).T:
            hashes = splitmix64(hashes ^ kmers)
        return hashes.astype(">u4").tobytes()

    def fingerprint(self, text: Column) -> Column:
        """Return the binary fingerprint of the full text, treating null as an empty string."""
        return batched_udf(self.sketch, "binary")(to_utf8_bytes(text))

    def likeness(self, left_col: Column, right_col: Column) -> Column:
        """Return the fraction of matching tuples in two fingerprints.

        The similarity is 1 for identical texts and null if either fingerprint is null.
        """

        def compute_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
            zero_fill = bytes(4 * self.tuples)
            left_hashes, right_hashes = (
                np.frombuffer(
                    b"".join(side.fill_null(zero_fill).to_pylist()), np.uint32
                )
                for side in (left, right)
            )
            null_mask = np.asarray(left.is_null()) | np.asarray(right.is_null())
            return pa.array(
                (left_hashes == right_hashes).reshape(-1, self.tuples).mean(axis=1),
                mask=null_mask,
            )

        return arrow_udf(compute_similarity, "double")(left_col, right_col)


def with_fingerprints(
    documents: DataFrame,
    text_column: str = "text",
    scheme: OrderMinHash = OrderMinHash(),
) -> DataFrame:
    """Add the binary ``fingerprint`` of each row's text, without a shuffle.

    The fingerprint depends only on the text, so duplicate rows and identical texts get the same
    value. Null is treated as an empty string, long texts are not truncated, and empty input yields
    an empty result.
    """
    return documents.withColumn("fingerprint", scheme.fingerprint(column(text_column)))
