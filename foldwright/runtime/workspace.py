"""Intermediate results on the cluster's shared storage.

Everything is stored under ``spark.checkpoint.dir``, so results with truncated lineage
survive executor loss.
"""

import threading
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from foldwright.runtime.filesystem import OwnedFolder

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_roots: dict[str, tuple[str, OwnedFolder]] = {}
_lock = threading.RLock()
_temporary_tables: ContextVar[ExitStack | None] = ContextVar(
    "temporary_tables", default=None
)


def _find_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if configured_dir := spark.conf.get("spark.checkpoint.dir", None):
        return configured_dir
    if app_checkpoint_dir := sc.getCheckpointDir():
        return app_checkpoint_dir.rpartition("/")[0]
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse_dir.startswith("file:") and not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return warehouse_dir


def _application_roots(spark: SparkSession) -> tuple[str, OwnedFolder]:
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId not in _roots:
            shared_dir = _find_shared_root(spark)
            app_dir = OwnedFolder(spark, f"{shared_dir}/foldwright-{uuid4().hex}")
            app_dir.remove_at_exit()
            if sc.getCheckpointDir() is None:
                sc.setCheckpointDir(f"{app_dir.path}/checkpoints")
            _roots[sc.applicationId] = shared_dir, app_dir
        return _roots[sc.applicationId]


def shared_root(spark: SparkSession) -> str:
    """Return the root shared by all applications: the checkpoint directory, else the warehouse."""
    return _application_roots(spark)[0]


def durable_path(spark: SparkSession, name: str) -> str:
    """Return a stable path on shared storage for results reused across application restarts."""
    return f"{shared_root(spark)}/foldwright-store/{name}"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path on shared storage, deleted when the application exits."""
    return f"{_application_roots(spark)[1].path}/{prefix}-{uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage. Best for results read in full."""
    shared_root(frame.sparkSession)
    return frame.checkpoint()


def release_checkpoint(frame: DataFrame) -> None:
    """Have Spark's ContextCleaner delete a :func:`checkpoint` result that is no longer needed."""
    cleaner = frame.sparkSession._jsc.sc().cleaner()
    if cleaner.isDefined():
        cleaner.get().doCleanCheckpoint(frame._jdf.logicalPlan().rdd().id())


def pin_file_splits(scan: DataFrame) -> DataFrame:
    """Pin a file scan's splits so they are the same on every read, without persisting any data.

    Otherwise, Spark sizes splits by the number of cores available at read time.
    """
    spark, jdf = scan.sparkSession, scan._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )


class ScratchTable:
    """A temporary Parquet table on shared storage that can be dropped after use."""

    def __init__(
        self, frame: DataFrame, compression: str | None = None, **options: str
    ):
        spark = frame.sparkSession
        self._folder = OwnedFolder(spark, scratch_path(spark, "table"))
        frame.write.options(**options).parquet(
            self._folder.path, "append", compression=compression
        )
        self.frame = spark.read.schema(frame.schema).parquet(self._folder.path)

    def drop(self) -> None:
        """Delete the table's files; the DataFrame cannot be read afterwards."""
        self._folder.remove()


def materialize(frame: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize a DataFrame as Parquet for column pruning and accurate size statistics."""
    table = ScratchTable(frame, compression)
    if (exit_stack := _temporary_tables.get()) is not None:
        exit_stack.callback(table.drop)
    return table.frame


@contextmanager
def temporary_tables() -> Iterator[None]:
    """On exit, drop all tables that this thread created with :func:`materialize` in the context.

    This stops long-running applications, such as streaming jobs, from filling shared storage.
    """
    with ExitStack() as exit_stack:
        exit_stack.callback(_temporary_tables.reset, _temporary_tables.set(exit_stack))
        yield


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Yield a function that writes a DataFrame to a scratch table, which is dropped on exit.

    Only :func:`materialize` results remain on disk. Shuffle files are deleted as soon as
    the query that wrote them finishes, rather than at a later garbage collection.
    """
    with ExitStack() as exit_stack:

        def write_scratch_table(frame: DataFrame, **options: str) -> DataFrame:
            table = ScratchTable(frame, **options)
            exit_stack.callback(table.drop)
            return table.frame

        exit_stack.callback(
            spark.conf.set, _SHUFFLE_CLEANUP, spark.conf.get(_SHUFFLE_CLEANUP)
        )
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
        yield write_scratch_table
