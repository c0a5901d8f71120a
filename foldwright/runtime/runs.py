"""Output directories and metrics reporting for job runs."""

import json
import logging
from datetime import datetime, timezone
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

from foldwright.runtime import filesystem
from foldwright.runtime.workspace import durable_path, scratch_path

logger = logging.getLogger("foldwright")


def report(job: str, **figures: Any) -> None:
    """Log metrics as one JSON line and expose them to log handlers as ``record.figures``."""
    logger.info("%s %s", job, json.dumps(figures), extra={"figures": figures})


class Run:
    """Context manager for a single job run.

    Each run writes to its own timestamped directory under ``output/out``, so nothing is ever
    overwritten. ``report.json`` is written last and serves as the success marker. Without an
    output location, the files are deleted when the application exits.
    """

    def __init__(self, spark: SparkSession, job: str, output: str | None = None):
        self._spark = spark
        self._job = job
        self._output = output
        self._figures: dict[str, Any] = {}
        run_id = f"{datetime.now(timezone.utc):%Y%m%d_%H%M%S}_{uuid4().hex[:8]}"
        self.folder = f"{output or scratch_path(spark, 'output')}/out/{job}_{run_id}"

    def path(self, name: str) -> str:
        """Return the path of the output ``name`` in this run's directory."""
        return f"{self.folder}/{name}"

    def store(self, name: str) -> str:
        """Return a persistent path for results that later runs on the same input can reuse."""
        if self._output is None:
            return durable_path(self._spark, name)
        return f"{self._output}/store/{name}"

    @property
    def progress(self) -> str | None:
        """Path for per-round training progress, or None if the run has no output location."""
        return None if self._output is None else self.store("progress")

    def report(self, **figures: Any) -> None:
        """Log metrics and record them for ``report.json``."""
        self._figures.update(figures)
        report(self._job, **figures)

    def __enter__(self) -> "Run":
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        if error_type is None:
            self.report(output=self.folder)
            report_json = json.dumps(self._figures, indent=2)
            filesystem.write_text(self._spark, self.path("report.json"), report_json)
