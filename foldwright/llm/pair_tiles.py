"""Count adjacent pairs (bigrams) of frequency-ranked ids using direct-address tiles.

Ids are ranks in descending frequency order, split into bands that widen from head to tail. A band
of left ids and a band of right ids form a tile, in which each pair is addressed by its cell index.
Tiles near the head are small and dense, and are counted in an array with ``bincount``. Tiles in the
tail are large and sparse, and are counted as sorted coordinate lists.

Each tile's cells are partitioned round-robin into *stripes*, with the number of stripes based on an
upper bound on the tile's pair count. One task counts one stripe. Pairs are pre-aggregated within
each text block, so even the most frequent pair sends only one record per block to its stripe.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame

# Band edges grow by this factor, with the width capped so that cell indices fit in 63 bits.
_BAND_GROWTH_FACTOR = 16
_MAX_BAND_WIDTH = 2**28


@dataclass(frozen=True)
class TileSizes:
    """Per-task memory limits. These affect the execution strategy but never the counts.

    Attributes:
        head_ids: Number of ids in the first band.
        stripe_pairs: Maximum expected number of pair occurrences per stripe.
        dense_cells: Maximum number of cells for a stripe to be counted in a dense array.
        block_bytes: Bytes of text encoded per block.
    """

    head_ids: int = 1024
    stripe_pairs: int = 4_000_000
    dense_cells: int = 2**22
    block_bytes: int = 8 * 2**20


@dataclass(frozen=True)
class Tiling:
    """Tile layout: band ``edges`` and each tile's first stripe (``firsts``), in row-major order."""

    edges: np.ndarray
    firsts: np.ndarray
    dense_cells: int

    @classmethod
    def of(cls, ranked_df: DataFrame, sizes: TileSizes) -> "Tiling":
        """Build a tiling from a DataFrame with a consecutive, zero-based ``id`` and ``count``."""
        num_ids, edges = ranked_df.count(), [0]
        while edges[-1] < max(num_ids, 1):
            width = min(
                edges[-1] * (_BAND_GROWTH_FACTOR - 1) or sizes.head_ids, _MAX_BAND_WIDTH
            )
            edges.append(min(edges[-1] + width, max(num_ids, 1)))
        band_filters = [
            f"id >= {start} AND id < {end}" for start, end in pairwise(edges)
        ]
        band_counts = ranked_df.selectExpr(
            *[f"sum(count) FILTER (WHERE {cond})" for cond in band_filters]
        ).first()
        return cls.for_masses(edges, [count or 0 for count in band_counts], sizes)

    @classmethod
    def for_masses(
        cls, edges: list[int], band_counts: list[int], sizes: TileSizes
    ) -> "Tiling":
        """Build a tiling from per-band occurrence counts.

        A tile's pair count is bounded by the smaller count of its two bands.
        """
        # Use an odd stripe count so that a tile column is not skewed onto a few stripes.
        num_stripes = (
            np.minimum.outer(band_counts, band_counts).ravel() // sizes.stripe_pairs | 1
        )
        return cls(
            np.array(edges),
            np.concatenate([[0], np.cumsum(num_stripes)]),
            sizes.dense_cells,
        )

    def locate(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pair's stripe and its address within that stripe."""
        widths = np.diff(self.edges)
        row, column = (
            np.searchsorted(self.edges, ids, "right") - 1 for ids in (left, right)
        )
        cell = (left - self.edges[row]) * widths[column] + right - self.edges[column]
        tile = row * len(widths) + column
        address, offset = np.divmod(cell, np.diff(self.firsts)[tile])
        return self.firsts[tile] + offset, address

    def pairs_at(
        self, stripe: int, addresses: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Decode addresses within a stripe into left and right ids."""
        row, column, offset, num_stripes = self._place(stripe)
        left, right = np.divmod(
            addresses * num_stripes + offset, np.diff(self.edges)[column]
        )
        return left + self.edges[row], right + self.edges[column]

    def is_dense(self, stripe: int) -> bool:
        """Return whether the stripe is small enough to count in a dense array."""
        row, column, _, num_stripes = self._place(stripe)
        widths = np.diff(self.edges)
        return bool(widths[row] * widths[column] <= self.dense_cells * num_stripes)

    def frequent(
        self, stripe: int, addresses: np.ndarray, counts: np.ndarray, min_count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sum partial counts by address and keep totals of at least ``min_count``.

        Return the addresses in ascending order with their totals. The dense path sums in float64,
        which is exact for counts up to 2**53.
        """
        if self.is_dense(stripe):
            totals = np.bincount(addresses, counts)
            frequent_addresses = np.flatnonzero(totals >= min_count)
            return frequent_addresses, totals[frequent_addresses].astype(np.int64)
        order = np.argsort(addresses)
        sorted_addresses = addresses[order]
        starts = np.flatnonzero(np.diff(sorted_addresses, prepend=-1))
        totals = np.add.reduceat(counts[order], starts, dtype=np.int64)
        return (
            sorted_addresses[starts[totals >= min_count]],
            totals[totals >= min_count],
        )

    def _place(self, stripe: int) -> tuple[int, int, int, int]:
        tile = np.searchsorted(self.firsts, stripe, "right") - 1
        start, end = self.firsts[tile : tile + 2]
        return *divmod(tile, len(self.edges) - 1), stripe - start, end - start
