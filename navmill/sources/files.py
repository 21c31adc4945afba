"""Directory operations on any Hadoop-compatible file system (local, HDFS or an object store)."""

import datetime as dt
import posixpath
from collections.abc import Callable

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"
VERSIONS_DIR = "_editions"


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._system.exists(self._path(path))

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of ``path``, which resolves the same way on every node."""
        return self._system.makeQualified(self._path(path)).toUri().toASCIIString()

    def is_complete(self, directory: str) -> bool:
        """Return whether ``directory`` has the success marker of a completed Spark write."""
        return self.exists(f"{directory}/{SUCCESS_MARKER}")

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match ``pattern``."""
        matches = self._system.globStatus(self._path(pattern)) or []
        return sorted(match.getPath().toString() for match in matches)

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not exist."""
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not move {source} to {target}")

    def make_temporary(self, directory: str) -> None:
        """Create a new directory that is deleted when the application exits."""
        if self.exists(directory):
            raise FileExistsError(directory)
        self._system.mkdirs(self._path(directory))
        self._system.deleteOnExit(self._path(directory))

    def remove(self, directory: str) -> None:
        """Recursively delete a directory written by this run."""
        self._system.delete(self._path(directory), True)


def _get_versions_dir(path: str) -> str:
    parent, name = posixpath.split(path.rstrip("/"))
    return posixpath.join(parent, VERSIONS_DIR, name)


def new_staging_path(path: str) -> str:
    """Return a timestamped staging path for the next version of ``path``."""
    return f"{_get_versions_dir(path)}/{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}/draft"


def commit_staged_output(spark: SparkSession, staging_path: str, path: str) -> None:
    """Move staged output to ``path``, backing up the previous version next to ``staging_path``."""
    fs = HadoopFileSystem(spark, path)
    if fs.exists(path):
        fs.move(path, f"{posixpath.dirname(staging_path)}/replaced")
    fs.move(staging_path, path)


def publish(spark: SparkSession, path: str, write_fn: Callable[[str], None]) -> None:
    """Publish the output of ``write_fn`` to ``path`` without risking the existing data.

    The new version is fully staged and then renamed into place, so ``write_fn`` may read ``path``
    and an interrupted run leaves it readable. The previous version is kept under ``_editions``.
    """
    staging_path = new_staging_path(path)
    write_fn(staging_path)
    commit_staged_output(spark, staging_path, path)


def resolve_published_path(spark: SparkSession, path: str) -> str:
    """Return ``path``, or its latest backup if a commit was interrupted between the two renames."""
    fs = HadoopFileSystem(spark, path)
    if fs.exists(path):
        return path
    backup_path = max(fs.glob(f"{_get_versions_dir(path)}/*/replaced"), default=None)
    commit_interrupted = backup_path and fs.exists(
        f"{posixpath.dirname(backup_path)}/draft"
    )
    return backup_path if commit_interrupted else path
