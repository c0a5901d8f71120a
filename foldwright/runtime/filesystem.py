"""File listing and small text file I/O on any Hadoop-compatible file system."""

import re
from contextlib import closing
from fnmatch import fnmatchcase

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def literal_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def base_name(path: str) -> str:
    """Return the last component of a path."""
    return path.rstrip("/").rpartition("/")[2]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, in the same form as :func:`find`."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def find(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``directory`` that match a glob pattern."""
    fs, hadoop_path = _resolve(spark, f"{literal_glob(directory)}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 text file, failing if it already exists."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode("utf-8"))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 text file."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode("utf-8")


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file within the same file system."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.rename(hadoop_path, _resolve(spark, new_path)[1]):
        raise OSError(f"cannot rename {path} to {new_path}")


class OwnedFolder:
    """A directory created by this process. Only such directories are safe for it to delete."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._filesystem, self._location = _resolve(spark, path)
        if self._filesystem.exists(self._location):
            raise FileExistsError(path)
        self._filesystem.mkdirs(self._location)

    def sizes(self, pattern: str) -> dict[str, int]:
        """Return the total size in bytes of each entry whose name matches a glob pattern."""
        entries = (
            status.getPath() for status in self._filesystem.listStatus(self._location)
        )
        return {
            entry.getName(): self._filesystem.getContentSummary(entry).getLength()
            for entry in entries
            if fnmatchcase(entry.getName(), pattern)
        }

    def remove(self, entry: str | None = None) -> None:
        """Recursively delete the directory, or only ``entry`` if given."""
        hadoop_path = (
            self._location if entry is None else self._location.suffix(f"/{entry}")
        )
        self._filesystem.delete(hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Mark the directory for recursive deletion when the application exits."""
        self._filesystem.deleteOnExit(self._location)
