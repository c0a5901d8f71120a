"""Least-squares trees grown level-wise, with one Spark aggregation over binned rows per level."""

import gc
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import cache, cached_property
from operator import add
from random import Random

import numpy as np
from pyspark import RDD

from foldwright.models.binned_rows import BinnedRows, PredictorBins, Split
from foldwright.models.trees import Tree
from foldwright.runtime.shipping import PickledOnce

# Above this many tasks, histograms are reduced on the executors before reaching the driver.
MAX_COLLECTED_TASKS = 128


@dataclass(frozen=True)
class BinnedTree:
    """A tree's ``splits``, one row of ``values`` per node, and its training row count."""

    splits: list[Split]
    values: np.ndarray
    rows: int

    def outputs(self, block: dict) -> np.ndarray:
        """Return the leaf values for each row in a block."""
        return self.values.T.take(
            BinnedRows(**block["bins"]).nodes(self.splits), axis=1
        ).T

    def plain(self) -> tuple:
        """Convert the tree to plain tuples to avoid pickling class definitions with it."""
        return [*map(tuple, self.splits)], self.values, self.rows

    @classmethod
    def of(cls, splits: Sequence[tuple], values: np.ndarray, rows: int) -> "BinnedTree":
        """Rebuild a tree from the output of :meth:`plain`."""
        return cls([Split(*split) for split in splits], values, rows)

    def as_data(self, bins: PredictorBins) -> Tree:
        """Convert to an equivalent tree that scores unbinned rows."""
        tree = Tree()
        split_idx = {split.node: i for i, split in enumerate(self.splits)}
        stack = [(0, None)]
        while stack:
            node, parent_idx = stack.pop()
            idx = len(tree.features)
            predictor = None
            test = None
            if parent_idx is not None:
                tree.rights[parent_idx] = idx
            if node in split_idx:
                _, predictor, left = self.splits[split_idx[node]]
                is_numeric = isinstance(left, int)
                test = (
                    bins.edges[predictor][left] if is_numeric else np.flatnonzero(left)
                ).tolist()
                stack += [
                    (2 * split_idx[node] + 2, idx),
                    (2 * split_idx[node] + 1, None),
                ]
            tree.features.append(predictor)
            tree.tests.append(test)
            tree.rights.append(None)
            tree.values.append(
                None if node in split_idx else self.values[node].tolist()
            )
        return tree


@cache
def _freeze_worker_gc() -> None:
    """Exclude a Python worker's imported objects from the garbage collection after each task.

    Traversing the pandas and PySpark objects takes longer than computing a level of a small tree.
    """
    gc.collect()
    gc.freeze()


def _histograms(
    blocks: Iterable[dict],
    splits: Sequence[Split],
    nodes: Sequence[int],
    all_rows: bool,
) -> np.ndarray | int:
    _freeze_worker_gc()
    return sum(
        BinnedRows(**blk["bins"]).histograms(
            splits, nodes, blk["drawn"] | all_rows, blk["terms"]
        )
        for blk in blocks
    )


@dataclass(frozen=True)
class HistogramTrees:
    """A histogram-based tree learner for blocks with ``bins``, ``terms`` and a ``drawn`` mask.

    A row's terms are its weight (if ``weighted``) followed by its targets times that weight.
    The best split minimizes the targets' sum of squared errors; ties go to the first candidate.
    """

    offsets: np.ndarray
    categorical: tuple[int, ...]
    weighted: bool
    depth: int
    leaf_rows: int
    predictor_share: float

    def fit(self, blocks: RDD, seed: int) -> BinnedTree:
        """Fit a tree to the sampled rows, or to all rows if the sample is empty."""

        def fit_partition(partition: Iterable[dict]) -> list[tuple]:
            partition = list(partition)
            return [
                self._grow(lambda *args: _histograms(partition, *args), seed).plain()
            ]

        def aggregate(splits: Sequence[Split], *args: object) -> np.ndarray:
            build_histograms = self._shipped_histograms
            split_tuples = [*map(tuple, splits)]
            sums = blocks.mapPartitions(
                lambda part: [build_histograms(part, split_tuples, *args)]
            )
            return (
                sums.treeReduce(add)
                if num_tasks > MAX_COLLECTED_TASKS
                else sum(sums.collect())
            )

        if (num_tasks := blocks.getNumPartitions()) > 1:
            return self._grow(aggregate, seed)
        # A single partition's sums are already the totals, so one job can build every level.
        (tree,) = blocks.mapPartitions(fit_partition).collect()
        return BinnedTree.of(*tree)

    @cached_property
    def _shipped_histograms(self) -> PickledOnce:
        return PickledOnce(_histograms)

    def _grow(self, aggregate: Callable[..., np.ndarray], seed: int) -> BinnedTree:
        width = len(self.offsets) - 1
        sampled = Random(seed).sample(
            range(width), max(1, round(width * self.predictor_share))
        )
        owners = np.repeat(np.arange(width), np.diff(self.offsets))
        bin_mask = np.isin(owners, sampled)

        splits, nodes = [], [0]
        sums = aggregate(splits, nodes, False)
        if all_rows := not sums[0].any():
            sums = aggregate(splits, nodes, True)
        totals = [sums[:, 0, : self.offsets[1]].sum(axis=1)]
        for level in range(1, self.depth + 1):
            parents, smaller, larger = [], [], []
            for idx, predictor, left, left_total in self._best_splits(
                sums, owners, bin_mask
            ):
                splits.append(Split(nodes[idx], predictor, left))
                totals += [left_total, totals[nodes[idx]] - left_total]
                small, big = sorted(
                    (len(totals) - 2, len(totals) - 1), key=lambda n: totals[n][0]
                )
                if totals[big][0] >= 2 * self.leaf_rows:
                    parents = [*parents, idx]
                    smaller = [*smaller, small]
                    larger = [*larger, big]
            if level == self.depth or not parents:
                break
            # Histogram subtraction: aggregate only the smaller child and derive its sibling.
            small_sums = aggregate(splits, smaller, all_rows)
            sums = np.hstack([small_sums, sums[:, parents] - small_sums])
            nodes = smaller + larger
        return BinnedTree(
            splits, self._means(np.array(totals).T).T.copy(), int(totals[0][0])
        )

    def _means(self, sums: np.ndarray) -> np.ndarray:
        return sums[1 + self.weighted :] / sums[int(self.weighted)]

    def _best_splits(
        self, sums: np.ndarray, owners: np.ndarray, bin_mask: np.ndarray
    ) -> list:
        """Return (node index, predictor, left bins, left sums) for each node with positive gain."""
        sums = sums.copy()
        orders = {}
        weight_idx = int(self.weighted)
        with np.errstate(divide="ignore", invalid="ignore"):
            for predictor in self.categorical:
                histogram = sums[
                    :, :, self.offsets[predictor] : self.offsets[predictor + 1]
                ]
                # Sort the categories by the mean of the target they separate best.
                means = self._means(histogram)
                target = np.nansum(means**2 * histogram[weight_idx], axis=2).argmax(
                    axis=0
                )
                orders[predictor] = np.argsort(
                    means[target, np.arange(len(target))], stable=True
                )
                histogram[:] = np.take_along_axis(
                    histogram, orders[predictor][None], axis=2
                )

            total = sums[:, :, : self.offsets[1]].sum(axis=2, keepdims=True)
            sums[:, :, self.offsets[1:-1]] -= total
            left = np.cumsum(sums, axis=2)
            right = total - left
            left_means = self._means(left)
            distance = ((left_means - self._means(right)) ** 2).sum(axis=0)
            is_valid = bin_mask & (
                np.minimum(left[0], right[0]) >= max(1, self.leaf_rows)
            )
            is_valid &= distance > 1e-20 * (left_means**2).sum(axis=0)
            gains = np.where(
                is_valid, distance * left[weight_idx] * right[weight_idx], 0
            )

        best = []
        for node_idx, bin_idx in enumerate(gains.argmax(axis=1).tolist()):
            if gains[node_idx, bin_idx] > 0:
                predictor = int(owners[bin_idx])
                left_bins = int(bin_idx - self.offsets[predictor])
                if predictor in orders:
                    left_bins = np.argsort(orders[predictor][node_idx]) <= left_bins
                best.append(
                    (node_idx, predictor, left_bins, left[:, node_idx, bin_idx].copy())
                )
        return best
