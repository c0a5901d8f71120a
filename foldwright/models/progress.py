"""Durable checkpoints for resuming interrupted training runs."""

from dataclasses import replace

from pyspark.sql import SparkSession

from foldwright.models.boosted_trees import BoostedTrees
from foldwright.runtime import filesystem
from foldwright.sources.stored import list_committed_snapshots, write_committed_snapshot


class TrainingCheckpoint:
    """Stores a training run's completed rounds as incremental snapshots in a dedicated directory.

    Each snapshot holds only the rounds since the previous one and is ignored until committed.
    Margins are not stored, as they can be recomputed from the trees in one pass over the data.
    """

    def __init__(self, spark: SparkSession, checkpoint_dir: str):
        self._spark, self._folder = spark, checkpoint_dir

    def record(self, model: BoostedTrees, start_round: int) -> None:
        """Save the rounds of ``model`` from the zero-based ``start_round`` onwards."""
        delta = {
            name: getattr(model, name)[start_round:]
            for name in ("trees", "curve", "sampled")
        }
        payload = replace(model, **delta).to_json()

        def write(path: str) -> None:
            filesystem.write_text(self._spark, f"{path}/rounds.json", payload)

        write_committed_snapshot(self._spark, self._folder, f"{start_round:09d}", write)

    def restore(self, model: BoostedTrees, max_rounds: int) -> BoostedTrees:
        """Add the saved rounds to an untrained model, up to the first gap or ``max_rounds``."""
        for path in list_committed_snapshots(self._spark, self._folder):
            start_round = int(filesystem.base_name(path).partition("-")[0])
            if start_round > model.rounds:
                break
            delta = BoostedTrees.from_json(
                filesystem.read_text(self._spark, f"{path}/rounds.json")
            )
            if start_round + delta.rounds > model.rounds:
                model = replace(
                    model,
                    trees=(model.trees[:start_round] + delta.trees)[:max_rounds],
                    curve=(model.curve[:start_round] + delta.curve)[: max_rounds + 1],
                    sampled=(model.sampled[:start_round] + delta.sampled)[:max_rounds],
                )
        return model
