"""Training rows whose features are binned once and reused for every tree."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from foldwright.functions.hashing import in_random_sample
from foldwright.models.trees import (
    extract_vector_columns,
    get_vector_indices_and_values,
)

# Sample size for estimating quantile bin edges, as in Spark ML. The edges then apply to all rows.
EDGE_SAMPLE_ROWS = 10_000

# Minimum rows per joint histogram cell for two features to be aggregated in a single pass.
ROWS_PER_JOINT_CELL = 3


def _edges(sample: np.ndarray, bins: int) -> np.ndarray:
    """Return midpoints between adjacent sample values that give roughly equal-frequency bins."""
    values, counts = np.unique(sample, return_counts=True)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= bins:
        return midpoints
    cumulative_counts = np.cumsum(counts).tolist()
    edge_indices = []
    target = stride = len(sample) / bins
    for i in range(len(midpoints)):
        if abs(cumulative_counts[i] - target) < abs(cumulative_counts[i + 1] - target):
            edge_indices.append(i)
            target += stride
    return midpoints[edge_indices]


@dataclass(frozen=True)
class PredictorBins:
    """Right-closed bins for each feature. ``categorical`` features have one bin per category."""

    edges: list[np.ndarray]
    categorical: tuple[int, ...]

    @classmethod
    def fit(
        cls, rows: DataFrame, count: int, num_features: int, bins: int
    ) -> "PredictorBins":
        """Fit bins to the ``vector`` of ``count`` rows, independent of order and partitioning."""
        sample_size = max(bins**2, EDGE_SAMPLE_ROWS)
        sample = (
            rows.filter(
                in_random_sample(["_key"], 2 * sample_size / max(count, 1), seed=0)
            )
            .select("_key", *get_vector_indices_and_values(rows))
            .orderBy("_key", "indices", "values")
            .limit(sample_size)
            .toArrow()
        )
        arrays = [sample[name].combine_chunks() for name in ("indices", "values")]
        columns = (
            extract_vector_columns(*arrays, range(num_features)) if num_features else {}
        )
        attrs = rows.schema["vector"].metadata.get("ml_attr", {}).get("attrs", {})
        cardinalities = {
            attr["idx"]: attr.get("num_vals") or len(attr["vals"])
            for attr in attrs.get("nominal", ())
        }
        edges = [
            (
                np.arange(cardinalities[i] - 1) + 0.5
                if i in cardinalities
                else _edges(column, bins)
            )
            for i, column in columns.items()
        ]
        return cls(edges, tuple(cardinalities))

    @property
    def offsets(self) -> np.ndarray:
        """The histogram offset of each feature's first bin, followed by the total bin count."""
        return np.cumsum([0, *[len(edges) + 1 for edges in self.edges]])

    def codes(self, indices: pa.ListArray, values: pa.ListArray) -> np.ndarray:
        """Convert feature vectors to a matrix of bin indices with one row per feature."""
        num_features = len(self.edges)
        codes = np.empty(
            (num_features, len(values)),
            np.min_scalar_type(max([0, *map(len, self.edges)])),
        )
        for i, column in extract_vector_columns(
            indices, values, range(num_features)
        ).items():
            codes[i] = np.searchsorted(self.edges[i], column)
        return codes


def _pack_complex_pairs(terms: np.ndarray) -> np.ndarray:
    """Pack a count of 1 and the terms into complex numbers, so one addition sums two values."""
    pairs = np.zeros((len(terms) // 2 + 1, terms.shape[1], 2))
    for i, term in enumerate([1, *terms]):
        pairs[i // 2, :, i % 2] = term
    return pairs.view(complex)[:, :, 0]


def _summed(
    index: np.ndarray, packed_terms: np.ndarray, shape: Sequence[int]
) -> np.ndarray:
    """Scatter-add each row of ``packed_terms`` by flat index into an array of the given shape."""
    tables = np.zeros((len(packed_terms), math.prod(shape)), complex)
    index = np.asarray(index, np.intp)
    for table, values in zip(tables, packed_terms):
        np.add.at(table, index, values)
    return tables.reshape(len(packed_terms), *shape)


def _take_by_index(table: np.ndarray, index: np.ndarray) -> np.ndarray:
    """Return ``table.take(index)`` without upcasting single-byte indices to 64 bits."""
    if table.itemsize > 1 or index.itemsize > 1:
        return table.take(index)
    return np.frombuffer(
        bytearray(index).translate(table.tobytes().ljust(256)), table.dtype
    )


class Split(NamedTuple):
    """A split of ``node``, where ``left`` is the last bin sent left or a mask of all such bins.

    The root is node 0, and split ``n`` of a tree creates child nodes ``2n + 1`` and ``2n + 2``.
    """

    node: int
    predictor: int
    left: int | np.ndarray


@dataclass(frozen=True)
class BinnedRows:
    """Bin indices for a block of rows, with each feature stored in dense or sparse form.

    Attributes:
        usual: the most frequent bin (mode) of each feature.
        dense: full columns for features that often differ from their mode.
        rare_rows, rare_cells: row indices and histogram cells of sparse features' non-mode values.
        rare_starts: each feature's start offset in ``rare_rows`` and ``rare_cells``.
    """

    count: int
    offsets: np.ndarray
    usual: np.ndarray
    dense: dict[int, np.ndarray]
    rare_rows: np.ndarray
    rare_cells: np.ndarray
    rare_starts: np.ndarray

    @classmethod
    def of(cls, codes: np.ndarray, offsets: np.ndarray) -> "BinnedRows":
        """Build a block from the bin indices returned by :meth:`PredictorBins.codes`."""
        modes = np.array(
            [np.bincount(column).argmax() for column in codes], codes.dtype
        )
        non_mode_mask = codes != modes[:, None]
        dense_features = np.flatnonzero(non_mode_mask.mean(axis=1) > 0.125)
        non_mode_mask[dense_features] = False
        features, rows = np.nonzero(non_mode_mask)
        cells = offsets[features] + codes[features, rows]
        starts = np.searchsorted(features, np.arange(len(codes) + 1))
        dense = {feature: codes[feature].copy() for feature in dense_features.tolist()}
        sparse = rows.astype(np.int32), cells.astype(np.int32), starts
        return cls(codes.shape[1], offsets, modes, dense, *sparse)

    def column(self, feature: int) -> np.ndarray:
        """Return the bin index of every row for one feature."""
        if feature in self.dense:
            return self.dense[feature]
        entries = slice(*self.rare_starts[feature : feature + 2])
        codes = np.full(self.count, self.usual[feature])
        codes[self.rare_rows[entries]] = (
            self.rare_cells[entries] - self.offsets[feature]
        )
        return codes

    def nodes(self, splits: Sequence[Split]) -> np.ndarray:
        """Apply the splits and return the leaf node of each row."""
        nodes = np.zeros(self.count, np.min_scalar_type(2 * len(splits)))
        for split_idx, (node, feature, left) in enumerate(splits):
            codes = self.column(feature)
            goes_right = (
                codes > left if isinstance(left, int) else _take_by_index(~left, codes)
            )
            delta = goes_right.view(np.uint8) + nodes.dtype.type(
                2 * split_idx + 1 - node
            )
            delta *= (nodes == node).view(np.uint8)
            nodes += delta
        return nodes

    def histograms(
        self,
        splits: Sequence[Split],
        node_ids: Sequence[int],
        drawn: np.ndarray,
        terms: np.ndarray,
    ) -> np.ndarray:
        """Return the count of ``drawn`` rows, then each term's sum, per requested node and cell."""
        node_slots = np.full(
            2 * len(splits) + 1, len(node_ids), np.min_scalar_type(len(node_ids))
        )
        node_slots[node_ids] = np.arange(len(node_ids))
        row_slots = _take_by_index(node_slots, self.nodes(splits))
        is_active = drawn & (row_slots < len(node_ids))

        num_cells = self.offsets[-1]
        active_entries = np.flatnonzero(is_active.take(self.rare_rows))
        rows = self.rare_rows.take(active_entries)
        index = row_slots.take(rows) * num_cells + self.rare_cells.take(active_entries)
        hist = _summed(
            index,
            _pack_complex_pairs(terms.take(rows, axis=1)),
            (len(node_ids), num_cells),
        )

        rows, sizes = np.flatnonzero(is_active), np.diff(self.offsets).tolist()

        def select_active_rows(column: np.ndarray) -> np.ndarray:
            return column if len(rows) == self.count else column.take(rows, axis=-1)

        packed_terms = _pack_complex_pairs(select_active_rows(terms))
        for group in self._groups(
            sizes, len(rows) // (ROWS_PER_JOINT_CELL * len(node_ids))
        ):
            shape = len(node_ids), *[sizes[feature] for feature in group]
            index = row_slots.astype(np.min_scalar_type(math.prod(shape)))
            for size, codes in zip(shape[1:], map(self.dense.get, group)):
                index *= size
                index += codes
            joint = _summed(select_active_rows(index), packed_terms, shape)
            marginals = (
                [joint] if len(group) == 1 else [joint.sum(axis=3), joint.sum(axis=2)]
            )
            for feature, sums in zip(group, marginals):
                hist[:, :, self.offsets[feature] : self.offsets[feature + 1]] = sums

        if len(self.dense) < len(sizes):
            totals = _summed(
                select_active_rows(row_slots), packed_terms, (len(node_ids), 1)
            )
            remainders = totals - np.add.reduceat(hist, self.offsets[:-1], axis=2)
            hist[:, :, self.offsets[:-1] + self.usual] += remainders
        return np.array(
            [part for pair in hist for part in (pair.real, pair.imag)][: len(terms) + 1]
        )

    def _groups(
        self, sizes: Sequence[int], max_cells: int
    ) -> Iterator[tuple[int, ...]]:
        """Yield dense features in pairs, or individually if their joint histogram is too large."""
        for pair in batched(sorted(self.dense, key=sizes.__getitem__), 2):
            within_limit = math.prod(sizes[feature] for feature in pair) <= max_cells
            yield from [pair] if within_limit else batched(pair, 1)
