"""A versioned, file-based model store shared by training and scoring jobs."""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from foldwright.runtime import filesystem
from foldwright.sources.stored import (
    Writer,
    list_committed_snapshots,
    write_committed_snapshot,
)

FORMAT = 1


def resolve_model_path(output_path: str | None, model_path: str | None) -> str:
    """Return ``model_path``, defaulting to ``<output_path>/model``."""
    if model_path is None and output_path is None:
        raise ValueError(
            "name the model's location, or an output location to keep it under"
        )
    return model_path or f"{output_path}/model"


@dataclass(frozen=True)
class ModelVersion:
    """A committed model version. Its tables are read lazily."""

    spark: SparkSession
    number: int
    path: str
    description: Mapping[str, Any]

    def table(self, name: str) -> DataFrame:
        """Read a table that was stored with the model."""
        return self.spark.read.parquet(
            filesystem.literal_glob(f"{self.path}/{name}.parquet")
        )


@dataclass(frozen=True)
class ModelStore:
    """Stores the versions of one ``kind`` of model under ``folder``.

    Small metadata, such as predictor names and bin edges, is stored as JSON. Tables that can grow
    with the row count, such as label encodings, are stored as Parquet. Versions are immutable and
    only visible once fully written, so scoring can run while a new version is being trained.
    """

    spark: SparkSession
    folder: str
    kind: str

    def versions(self) -> dict[int, str]:
        """Return the path of each committed version, keyed by version number."""
        paths = list_committed_snapshots(self.spark, self.folder, "v[0-9]*")
        return {
            int(filesystem.base_name(path)[1:].partition("-")[0]): path
            for path in paths
        }

    def add(
        self,
        metadata: Mapping[str, Any],
        tables: Mapping[str, DataFrame],
        write_trees: Writer,
    ) -> int:
        """Write a new version and return its number; ``write_trees`` is called with its path."""
        existing_versions = self.versions()
        next_version = self.open().number + 1 if existing_versions else 1
        payload = json.dumps(
            {"format": FORMAT, "kind": self.kind, **metadata}, indent=2
        )

        def write(path: str) -> None:
            for name, df in tables.items():
                df.write.parquet(f"{path}/{name}.parquet")
            write_trees(path)
            filesystem.write_text(self.spark, f"{path}/bundle.json", payload)

        write_committed_snapshot(self.spark, self.folder, f"v{next_version:06d}", write)
        return next_version

    def open(self, version: int | None = None) -> ModelVersion:
        """Open a committed version (default: latest), raising if its kind or format differs."""
        paths = self.versions()
        resolved_version = max(paths, default=None) if version is None else version
        if resolved_version not in paths:
            requested = "model" if version is None else f"version {version}"
            raise FileNotFoundError(f"{self.folder} holds no complete {requested}")
        path = paths[resolved_version]
        metadata = json.loads(filesystem.read_text(self.spark, f"{path}/bundle.json"))
        for field, expected in (("format", FORMAT), ("kind", self.kind)):
            if metadata.get(field) != expected:
                raise ValueError(
                    f"{path} has {field} {metadata.get(field)}, not {expected}"
                )
        return ModelVersion(self.spark, resolved_version, path, metadata)
