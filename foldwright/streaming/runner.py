"""Helpers for reading a table directory as a file stream and writing the stream to a sink."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from foldwright.runtime.filesystem import literal_glob
from foldwright.runtime.workspace import scratch_path
from foldwright.sources.schemas import SCHEMAS


@dataclass(frozen=True)
class Schedule:
    """Trigger and batch size settings for a streaming query.

    Attributes:
        files_per_batch: maximum number of files per micro-batch. Defaults to all new files.
        interval: processing-time trigger interval, such as ``"1 minute"``. By default the query
            stops after processing all available data, and the next run resumes from the checkpoint.
    """

    files_per_batch: int | None = None
    interval: str | None = None


AVAILABLE_NOW = Schedule()


class StreamJob:
    """A streaming job whose checkpoint and tables share a directory to stay in sync on restart."""

    def __init__(
        self, spark: SparkSession, name: str, output: str | None, schedule: Schedule
    ):
        self._spark = spark
        self._schedule = schedule
        self._folder = f"{output or scratch_path(spark, 'stream')}/{name}"

    def path(self, name: str) -> str:
        """Return the path of the table or model ``name`` in the job directory."""
        return f"{self._folder}/{name}"

    def arrivals(self, location: str, table: str) -> DataFrame:
        """Read a table's Parquet files as a stream, using its declared schema."""
        reader = self._spark.readStream.schema(SCHEMAS[table])
        if self._schedule.files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", self._schedule.files_per_batch)
        # Accept late files of any age. Using a glob also lets the path refer to a single file.
        reader = reader.option("maxFileAge", "36500d")
        return reader.parquet(f"{literal_glob(location)}/{{{table}.parquet}}")

    def for_each_batch(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, str], None]
    ) -> None:
        """Call ``process_batch`` with each micro-batch's new or updated rows and its batch ID.

        After a restart, a batch may be replayed with the same rows and the same ID.
        """
        writer = stream_df.writeStream.outputMode("update")
        self._run(
            writer.foreachBatch(
                lambda batch_df, epoch_id: process_batch(batch_df, f"batch{epoch_id}")
            )
        )

    def append(self, stream_df: DataFrame, name: str) -> DataFrame:
        """Append the stream's rows to the table ``name`` exactly once, and return that table."""
        self._run(
            stream_df.writeStream.format("parquet").option("path", self.path(name))
        )
        return self._spark.read.schema(stream_df.schema).parquet(self.path(name))

    def _run(self, writer: DataStreamWriter) -> None:
        if self._schedule.interval is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=self._schedule.interval)
        query = writer.option("checkpointLocation", self.path("progress")).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
