"""Snapshots of results, built once per input fingerprint and reused across runs.

Each snapshot is written to its own folder and is valid only once its commit marker exists. Partial
writes from interrupted runs are ignored, so nothing has to be renamed or deleted.
"""

import hashlib
from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, xxhash64

from foldwright.runtime import filesystem

COMMIT_MARKER = "_COMPLETE"

Writer = Callable[[str], None]


def write_committed_snapshot(
    spark: SparkSession, folder: str, label: str, write: Writer
) -> str:
    """Call ``write`` on a new folder prefixed with ``label``, commit it, and return its path."""
    path = f"{folder}/{label}-{uuid4().hex}"
    write(path)
    filesystem.write_text(spark, f"{path}/{COMMIT_MARKER}", "")
    return path


def list_committed_snapshots(
    spark: SparkSession, folder: str, label: str = "*"
) -> list[str]:
    """Return the paths of the committed snapshots under ``folder``, sorted by label."""
    markers = filesystem.find(spark, folder, f"{label}-*/{COMMIT_MARKER}")
    return [marker.removesuffix(f"/{COMMIT_MARKER}") for marker in markers]


def get_or_create_snapshot(
    spark: SparkSession, folder: str, fingerprint: str, write: Writer
) -> str:
    """Return the snapshot path for ``fingerprint``, calling ``write`` only if none exists."""
    snapshots = list_committed_snapshots(spark, folder, fingerprint)
    return (
        snapshots[0]
        if snapshots
        else write_committed_snapshot(spark, folder, fingerprint, write)
    )


def get_or_create_table(
    spark: SparkSession, folder: str, fingerprint: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Read the table stored for ``fingerprint``, calling ``build`` only if none exists."""
    path = get_or_create_snapshot(
        spark, folder, fingerprint, lambda path: build().write.parquet(path)
    )
    return spark.read.parquet(filesystem.literal_glob(path))


def content_fingerprint(frame: DataFrame, *settings: object) -> str:
    """Hash a DataFrame's rows, ignoring row order, along with the settings that affect a result."""
    hash_inputs = [column for name in frame.columns for column in (name, isnull(name))]
    totals = (
        frame.select(xxhash64(*hash_inputs).alias("digest"))
        .selectExpr("count(*)", "sum(CAST(digest AS DECIMAL(38, 0)))")
        .first()
    )
    return hashlib.sha256(repr((tuple(totals), settings)).encode("utf-8")).hexdigest()[
        :24
    ]


def list_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return ``path``, ``length`` and ``modificationTime`` for the files at or under ``paths``."""
    files = spark.read.format("binaryFile").load(
        [filesystem.literal_glob(path) for path in paths]
    )
    return files.select("path", "length", "modificationTime")


def compute_files_fingerprint(
    spark: SparkSession, paths: Sequence[str], *settings: object
) -> str:
    """Hash the input files' paths, sizes and modification times without reading their contents."""
    return content_fingerprint(list_files(spark, paths), *settings)
