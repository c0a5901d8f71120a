"""Gradient boosting with early stopping, over rows that are binned once.

Spark's GBT estimators support at most two classes, give their first tree full weight instead of
starting from a constant, and stop at the first round without improvement. Its decision trees would
recount, resample and rebin all rows in every round. This implementation instead caches blocks of
binned rows and their margins on the executors, and fits each tree to the current residuals.
"""

import math
import pickle
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, lit, size, xxhash64

from foldwright.functions.expressions import alias_columns
from foldwright.functions.hashing import in_numbered_share, shuffle_key
from foldwright.models.binned_rows import BinnedRows, PredictorBins
from foldwright.models.boosted_trees import BoostedTrees, TrainValidationErrors
from foldwright.models.histogram_trees import BinnedTree, HistogramTrees
from foldwright.models.objectives import Objective
from foldwright.models.progress import TrainingCheckpoint
from foldwright.models.trees import (
    TreeGrower,
    get_vector_struct,
    get_vector_indices_and_values,
)
from foldwright.runtime.concurrency import run_concurrently
from foldwright.runtime.runs import report
from foldwright.runtime.shipping import PickledOnce
from foldwright.runtime.workspace import checkpoint, release_checkpoint
from foldwright.sources.stored import content_fingerprint

# Sentinel for a missing predictor value: below all real values, so trees can split it off.
MISSING = -1e30

# Every task returns a full set of split statistics, so it needs enough rows to justify the cost.
BLOCK_ROWS = 2**16
MIN_TASK_ROWS = 2 * BLOCK_ROWS
MAX_TASK_ROWS = 1_000_000
# Binned rows are compact: one tree level over a million rows costs little more than task startup.
MAX_LEVEL_TASK_ROWS = 4 * MAX_TASK_ROWS

# Each pass of this many rounds ends by checkpointing, evaluating the errors and saving progress.
# Trees are never trained speculatively, only once the stopping rule is certain to require them.
ROUNDS_PER_PASS = 10

# A serialized block of training or validation rows, with its total loss after each recent round.
_BLOCK_SCHEMA = "held_out boolean, count long, losses array<double>, block binary"


def repartition_by_key(rows: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition and sort by ``_key`` so the result is independent of the input file layout."""
    return rows.repartition(num_partitions, "_key").sortWithinPartitions("_key")


def _task_count(rows: int, cores: int, max_task_rows: int) -> int:
    """Return enough full waves of tasks to respect ``max_task_rows``, or fewer for small inputs."""
    waves = math.ceil(rows / (cores * max_task_rows))
    return max(1, min(math.ceil(rows / MIN_TASK_ROWS), waves * cores))


@dataclass(frozen=True)
class RowSampler:
    """Samples a fraction (``share``) of rows per round by hashing the row key and round number."""

    share: float
    seed: int

    def with_lots(self, rows: DataFrame, count: int) -> DataFrame:
        """Add ``_lots``, the hashes that determine each round's sample, to ``count`` rows."""
        return rows.withColumn("_lots", array(shuffle_key(["_key"], self.seed)))

    def drawn(self, sample_keys: np.ndarray, number: int) -> np.ndarray:
        """Return a boolean mask of the rows sampled in round ``number``."""
        return in_numbered_share(sample_keys[:, 0], number, self.share)


def best_round(curve: Sequence[TrainValidationErrors]) -> int:
    """Return the earliest round (1-based) with the lowest validation error.

    Without validation errors, return the last round.
    """
    last_round = len(curve) - 1
    if curve[last_round].validation is None:
        return last_round
    return min(
        range(1, last_round + 1), key=lambda number: curve[number].validation, default=0
    )


@dataclass(frozen=True)
class Boosting:
    """A gradient-boosted tree learner and its hyperparameters.

    Attributes:
        rounds: maximum number of trees.
        rate: learning rate applied to every tree.
        patience: with validation rows, stop this many rounds after the best one. Any decrease in
            error counts as an improvement.
        row_share: fraction of rows sampled for each tree, by a hash of the key and round.
        predictor_share: fraction of predictors available to each tree, resampled every round.
        bins: split candidates per predictor; at least the highest categorical cardinality.
    """

    objective: Objective
    rounds: int
    rate: float
    depth: int
    patience: int = 50
    row_share: float = 1.0
    predictor_share: float = 1.0
    leaf_rows: int = 20
    bins: int = 32
    seed: int = 0

    @property
    def draws(self) -> RowSampler:
        """The sampler that selects the training rows for each round."""
        return RowSampler(self.row_share, self.seed)

    def fit(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        label: str,
        validation: Column | None = None,
        progress: str | None = None,
    ) -> BoostedTrees:
        """Train a model to predict ``label`` from the ``vector`` column; ``keys`` identify rows.

        Rows flagged by ``validation`` are held out for early stopping, and the model is truncated
        to the round with the lowest validation error.

        Trees are checkpointed under the ``progress`` directory during training. A later fit with
        the same rows and settings, or with more ``rounds``, resumes from there and produces the
        same model as an uninterrupted run. Any number of different fits can share the directory.
        """
        return _TrainingState(self, keys, label, progress, rows, validation).run()

    def fit_folds(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        label: str,
        folds: Sequence[Column],
        progress: str | None = None,
    ) -> list[BoostedTrees]:
        """Train one model per validation flag in ``folds`` concurrently, as in :meth:`fit`."""

        def fit_fold(validation: Column) -> BoostedTrees:
            return _TrainingState(
                self, keys, label, progress, rows, validation, len(folds)
            ).run()

        return run_concurrently(
            rows.sparkSession, *[partial(fit_fold, fold) for fold in folds]
        )

    def fit_and_refit(
        self,
        trials: Sequence[tuple[DataFrame, Column]],
        rows: DataFrame,
        keys: Sequence[str],
        label: str,
        progress: str | None = None,
    ) -> tuple[list[BoostedTrees], BoostedTrees]:
        """Train a model per (DataFrame, validation flag) trial and a final model on all ``rows``.

        The final model's tree count is the highest best round of any trial. That value never
        decreases, so the final model trains up to it in full passes while the trials still run.
        """
        spark = rows.sparkSession
        create_state = partial(
            _TrainingState, self, keys, label, progress, fits=len(trials) + 1
        )
        *trial_states, final_state = run_concurrently(
            spark, *[partial(create_state, *args) for args in [*trials, (rows, None)]]
        )
        while True:
            final_state.limit = min(
                self.rounds, max(1, *[trial.best for trial in trial_states])
            )
            if any(trial.rounds_due() for trial in trial_states):
                final_state.limit -= final_state.limit % ROUNDS_PER_PASS
            steps = [
                state.advance
                for state in [*trial_states, final_state]
                if state.rounds_due()
            ]
            if not steps:
                return [trial.finish() for trial in trial_states], final_state.finish()
            run_concurrently(spark, *steps)


def _serialize_block(
    block: dict, held_out: bool, losses: list[float]
) -> pa.RecordBatch:
    values = (
        held_out,
        len(block["labels"]),
        losses,
        pickle.dumps(block, pickle.HIGHEST_PROTOCOL),
    )
    return pa.record_batch(
        [[value] for value in values], ["held_out", "count", "losses", "block"]
    )


def _downcast_labels(labels: np.ndarray) -> np.ndarray:
    """Downcast labels to int8 when lossless, because every tree level reads the whole block."""
    with np.errstate(invalid="ignore"):
        int8_labels = labels.astype(np.int8)
    return int8_labels if (int8_labels == labels).all() else labels


def _build_binned_blocks(
    batches: Iterator[pa.RecordBatch], bins: PredictorBins, objective: Objective
) -> Iterator[pa.RecordBatch]:
    """Bin the rows and group them into separate training and validation blocks."""
    buffers = {False: [], True: []}

    def flush_buffer(held_out: bool) -> pa.RecordBatch:
        codes, *arrays = zip(*buffers[held_out])
        labels, margins, sample_keys = map(np.concatenate, arrays)
        buffers[held_out], margins = [], np.asfortranarray(margins)
        binned = vars(BinnedRows.of(np.hstack(codes), bins.offsets))
        block = {"bins": binned, "labels": _downcast_labels(labels), "margins": margins}
        if not held_out:
            block["lots"] = sample_keys
        return _serialize_block(
            block, held_out, [objective.losses(labels, margins).sum()]
        )

    for batch in filter(len, batches):
        codes = bins.codes(batch["indices"], batch["values"])
        flattened = [np.asarray(batch[name].flatten()) for name in ("_margin", "_lots")]
        arrays = [
            np.asarray(batch["label"]),
            *[arr.reshape(len(batch), -1) for arr in flattened],
        ]
        for split in buffers:
            if (mask := np.asarray(batch["_held_out"]) == split).any():
                buffers[split].append(
                    (codes.compress(mask, axis=1), *[a[mask] for a in arrays])
                )
            if sum(len(chunk[1]) for chunk in buffers[split]) >= BLOCK_ROWS:
                yield flush_buffer(split)
    yield from [flush_buffer(split) for split in buffers if buffers[split]]


def _update_block_margins(
    batches: Iterator[pa.RecordBatch],
    trees: list[BinnedTree],
    objective: Objective,
    rate: float,
) -> Iterator[pa.RecordBatch]:
    """Apply ``trees`` to each block's margins and compute the total loss after each tree."""
    for batch in batches:
        for held_out, serialized in zip(batch["held_out"].to_pylist(), batch["block"]):
            block = pickle.loads(serialized.as_buffer())
            losses = []
            for tree in trees:
                block["margins"] = objective.moved(
                    block["margins"], tree.outputs(block), rate
                )
                losses.append(objective.losses(block["labels"], block["margins"]).sum())
            yield _serialize_block(block, held_out, losses)


@dataclass(frozen=True)
class _RoundPreparer:
    """Prepares a block for a round: applies the ``last`` tree, then adds terms and a sample mask.

    Gradient terms are quantized to multiples of ``unit``. Their sums are then exact in any order,
    so the trees do not depend on how the rows are partitioned.
    """

    objective: Objective
    rate: float
    draws: RowSampler
    unit: float

    def __call__(self, block: dict, number: int, last: tuple | None) -> dict:
        margins = block["margins"]
        if last is not None:
            margins = self.objective.moved(
                margins, BinnedTree.of(*last).outputs(block), self.rate
            )
        quantized = np.rint(
            self.objective.terms(block["labels"], margins) / self.unit, order="C"
        )
        sample_mask = self.draws.share >= 1 or self.draws.drawn(block["lots"], number)
        return block | {
            "margins": margins,
            "terms": quantized * self.unit,
            "drawn": sample_mask,
        }


class _TrainingState:
    """State of one training run: the current model, and the rows with their margins and losses.

    Between checkpoints, margins are cached on the executors. If an executor is lost, its partitions
    are recomputed from the last checkpoint by reapplying the few newer trees, without retraining.

    ``fits`` is the number of concurrent runs. They divide the cores between them, because extra
    tasks would only queue at every tree level.
    """

    def __init__(
        self,
        learner: Boosting,
        keys: Sequence[str],
        label: str,
        progress: str | None,
        rows: DataFrame,
        validation: Column | None,
        fits: int = 1,
    ):
        self._learner = learner
        self._objective = learner.objective
        self._cores = math.ceil(
            rows.sparkSession.sparkContext.defaultParallelism / fits
        )
        held_out = lit(False) if validation is None else validation
        extra_cols = alias_columns(
            _key=xxhash64(*keys), label=col(label).cast("double"), _held_out=held_out
        )
        input_df = checkpoint(rows.select("vector", *extra_cols))
        vector = get_vector_struct(input_df)
        train_df = input_df.filter("NOT _held_out")
        count, base_margin, num_predictors, label_range = train_df.agg(
            F.count("*"),
            self._objective.start(),
            F.max(coalesce(vector["size"], size(vector["values"]))),
            expr("max(coalesce(label, double('nan'))) - min(label)"),
        ).first()
        if count and not math.isfinite(label_range):
            raise ValueError(f"{label} must be a finite number in every training row")
        total = input_df.count()
        # Terms of up to 16 times the label range then sum exactly within a double's 53 bits.
        self._unit = 2.0 ** (
            math.frexp(16 * (label_range or 1) * max(count, 1))[1] - 53
        )

        self.limit = learner.rounds
        self._model = BoostedTrees(
            self._objective, base_margin, learner.rate, count, total - count
        )
        self._progress = None
        if progress is not None:
            self._resume(input_df, progress)
        self._bins = bins = PredictorBins.fit(
            train_df, count, num_predictors or 0, learner.bins
        )
        tree_params = learner.depth, learner.leaf_rows, learner.predictor_share
        self._grower = TreeGrower(
            HistogramTrees(
                bins.offsets, bins.categorical, self._objective.WEIGHTED, *tree_params
            )
        )
        self._prepare = PickledOnce(
            _RoundPreparer(self._objective, learner.rate, learner.draws, self._unit)
        )
        self._stored = checkpoint(self._binned(input_df, total))
        self._level_tasks = _task_count(total, self._cores, MAX_LEVEL_TASK_ROWS)
        self._since_stored: list[BinnedTree] = []
        self._cached: list[RDD] = []
        release_checkpoint(input_df)
        self._take_stock(self._stored)

    @property
    def best(self) -> int:
        return min(self.limit, best_round(self._model.curve))

    def rounds_due(self) -> int:
        """Return the number of additional rounds that must run before training can stop."""
        patience = self._learner.patience if self._model.validation_rows else self.limit
        last_round = min(self.limit, self.best + patience)
        return (
            max(0, last_round - self._model.rounds) if self._model.training_rows else 0
        )

    def advance(self) -> None:
        """Train and evaluate the pending rounds, up to the end of the current pass."""
        start_round = self._model.rounds
        with ExitStack() as on_failure:
            on_failure.callback(self._uncache)
            for _ in range(
                min(self.rounds_due(), ROUNDS_PER_PASS - start_round % ROUNDS_PER_PASS)
            ):
                self._grow()
            on_failure.pop_all()
        trees = [*self._since_stored]
        rate = self._learner.rate
        update = partial(
            _update_block_margins, trees=trees, objective=self._objective, rate=rate
        )
        blocks = self._stored.mapInArrow(update, self._stored.schema)
        if self._model.rounds % ROUNDS_PER_PASS == 0:
            self._uncache()
            previous_checkpoint = self._stored
            blocks = checkpoint(blocks)
            self._stored, self._since_stored = blocks, []
            release_checkpoint(previous_checkpoint)
        self._take_stock(blocks)
        if self._progress is not None:
            self._progress.record(self._model, start_round)

    def run(self) -> BoostedTrees:
        """Train until the stopping rule is met and return the final model."""
        while self.rounds_due():
            self.advance()
        return self.finish()

    def finish(self) -> BoostedTrees:
        self._uncache()
        release_checkpoint(self._stored)
        return replace(self._model, trees=self._model.trees[: self.best])

    def _resume(self, input_df: DataFrame, base_dir: str) -> None:
        fingerprint_df = input_df.withColumn("vector", get_vector_struct(input_df))
        settings = replace(self._learner, rounds=0), input_df.schema["vector"].metadata
        checkpoint_dir = f"{base_dir}/{content_fingerprint(fingerprint_df, *settings)}"
        self._progress = TrainingCheckpoint(input_df.sparkSession, checkpoint_dir)
        self._model = self._progress.restore(self._model, self.limit)
        if self._model.rounds:
            report("boosting", resumed_after_round=self._model.rounds)

    def _uncache(self, keep: int = 0) -> None:
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()

    def _binned(self, rows: DataFrame, count: int) -> DataFrame:
        """Convert the rows to binned blocks with the current model's margins."""
        if self._learner.row_share < 1:
            rows = self._learner.draws.with_lots(rows, count)
        else:
            rows = rows.withColumn("_lots", array().cast("array<long>"))
        num_tasks = _task_count(count, self._cores, MAX_TASK_ROWS)
        labelled_df = rows.filter("label IS NOT NULL AND _held_out IS NOT NULL")
        margin_expr = (
            "_margin" if isinstance(self._model.start, list) else "array(_margin)"
        )
        return (
            self._model.with_margin(repartition_by_key(labelled_df, num_tasks))
            .select(
                "_held_out",
                "label",
                "_lots",
                *get_vector_indices_and_values(rows),
                *alias_columns(_margin=margin_expr),
            )
            .mapInArrow(
                partial(
                    _build_binned_blocks, bins=self._bins, objective=self._objective
                ),
                _BLOCK_SCHEMA,
            )
        )

    def _take_stock(self, blocks: DataFrame) -> None:
        """Append the mean training and validation loss of each new round to the learning curve."""
        block_stats = blocks.drop("block").collect()

        def mean_loss(held_out: bool, lag: int) -> float | None:
            split_stats = [row for row in block_stats if row["held_out"] == held_out]
            count = sum(row["count"] for row in split_stats)
            return (
                math.fsum(row["losses"][-lag] for row in split_stats) / count
                if count
                else None
            )

        lags = range(self._model.rounds + 1 - len(self._model.curve), 0, -1)
        errors = [
            TrainValidationErrors(mean_loss(False, n), mean_loss(True, n)) for n in lags
        ]
        self._model = replace(self._model, curve=(*self._model.curve, *errors))

    def _grow(self) -> None:
        """Fit the next tree to the rows sampled for its round."""
        learner = self._learner
        objective = self._objective
        round_idx = self._model.rounds
        if self._since_stored:
            blocks, last_tree = self._cached[-1], self._since_stored[-1].plain()
        else:
            pickled = (
                self._stored.filter("NOT held_out")
                .select("block")
                .coalesce(self._level_tasks)
            )
            blocks, last_tree = pickled.rdd.map(lambda row: pickle.loads(row[0])), None
        prepare = self._prepare
        prepared_rdd = blocks.map(lambda block: prepare(block, round_idx, last_tree))
        self._cached.append(prepared_rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER))
        tree = self._grower.grow(prepared_rdd, learner.seed + round_idx)
        # Fitting materialized the latest cached RDD, so the previous one can be unpersisted.
        self._uncache(keep=1)

        scale = (
            objective.FIRST_STEP / learner.rate
            if objective.FIRST_STEP and not round_idx
            else 1
        )
        tree = replace(tree, values=scale * objective.leaf_values(tree.values))
        self._since_stored.append(tree)
        trees = (*self._model.trees, tree.as_data(self._bins))
        self._model = replace(
            self._model, trees=trees, sampled=(*self._model.sampled, tree.rows)
        )
