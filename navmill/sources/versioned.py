"""Versioned Parquet tables for incremental writes from a stream or a daily merge.

Each write creates a new directory, ``<path>/version=<n>``, and nothing is modified in place. A
version is committed once its write completes, and rewriting a committed version is a no-op. Readers
therefore never see a partial update, and an interrupted update can always be replayed.
"""

import posixpath
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, struct
from pyspark.sql.types import StructType

from navmill.sources.files import SUCCESS_MARKER, HadoopFileSystem


def _parse_version_from_path(path: str) -> int:
    return int(posixpath.dirname(path).rpartition("=")[2])


class _VersionedTableBase:
    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema)
        self._files = HadoopFileSystem(spark, path)

    def versions(self) -> list[int]:
        """Return the committed versions in ascending order."""
        markers = self._files.glob(f"{self._path}/version=*/{SUCCESS_MARKER}")
        return sorted(map(_parse_version_from_path, markers))

    def last_version(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        return max(self.versions(), default=0)

    def _folder(self, version: int) -> str:
        return f"{self._path}/version={version}"

    def _write(
        self, df: DataFrame, version: int, partition_cols: Sequence[str] = ()
    ) -> None:
        writer = (
            df.select(*self._schema.names)
            .to(self._schema)
            .write.partitionBy(*partition_cols)
        )
        writer.mode("overwrite").parquet(self._folder(version))

    def _scan(self, paths: Iterable[str]) -> DataFrame:
        paths = list(paths)
        if not paths:
            return self._spark.createDataFrame([], self._schema).limit(0)
        reader = self._spark.read.schema(self._schema).option("basePath", self._path)
        return reader.parquet(*paths).select(*self._schema.names)


class AppendOnlyTable(_VersionedTableBase):
    """An append-only table, read as the union of all committed versions."""

    def append(self, df: DataFrame, version: int) -> DataFrame:
        """Idempotently append ``df`` as ``version`` and return that version's stored rows."""
        if not self._files.is_complete(self._folder(version)):
            self._write(df, version)
        return self._scan([self._folder(version)])

    def read(self, since: int = 0) -> DataFrame:
        """Return all rows appended in version ``since`` or later."""
        return self._scan(
            self._folder(version) for version in self.versions() if version >= since
        )


class VersionedTable(_VersionedTableBase):
    """A table whose latest version supersedes earlier ones.

    With a ``partition`` column, a version holds only the partitions that changed, and each
    partition is read from the latest version that contains it. The column must be a calendar
    period, which keeps its cardinality low, and an update must not empty a partition.

    An instance deletes the versions it wrote itself once they are two updates out of date.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition: str | None = None
    ) -> None:
        super().__init__(spark, path, schema)
        self._partition = partition
        self._own_versions: set[int] = set()

    def read(self) -> DataFrame:
        """Return the current snapshot, which is empty before the first commit."""
        return self._scan(self._current_folders())

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Return the current snapshot, pruned to the partitions present in ``df``."""
        if not self._partition or not self.versions():
            return self.read()
        partition_values = df.agg(collect_set(self._partition)).first()[0]
        return self.read().filter(col(self._partition).isin(partition_values))

    def commit(self, df: DataFrame, version: int) -> None:
        """Overwrite the table with ``df`` or, if partitioned, only the partitions in ``df``."""
        if any(committed >= version for committed in self.versions()):
            return
        active_versions = set(self._current_folders().values())
        partition_cols = [self._partition] if self._partition else []
        self._write(df.hint("rebalance", *partition_cols), version, partition_cols)
        for superseded in self._own_versions - active_versions:
            self._files.remove(self._folder(superseded))
        self._own_versions = (self._own_versions & active_versions) | {version}

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        version: int,
        replacing: DataFrame | None = None,
    ) -> None:
        """Upsert ``df`` into the table, matching ``keys`` with null-safe equality.

        If given, ``replacing`` supplies the keys to remove instead of ``df``. Use it for updates
        that also delete rows, or to avoid recomputing ``df`` just for its keys.
        """
        if self.versions():
            join_key = struct(*keys)
            replacing = df if replacing is None else replacing
            outdated_keys = replacing.select(join_key.alias("outdated"))
            existing = self.read_partitions_of(replacing)
            unchanged = existing.join(
                outdated_keys, join_key == col("outdated"), "left_anti"
            )
            df = unchanged.unionByName(df.select(*unchanged.columns))
        self.commit(df, version)

    def _current_folders(self) -> dict[str, int]:
        """Map each directory in the current snapshot to its version."""
        committed = self.versions()
        if not self._partition:
            return {self._folder(version): version for version in committed[-1:]}
        all_paths = self._files.glob(f"{self._path}/version=*/{self._partition}=*")
        paths = (
            path for path in all_paths if _parse_version_from_path(path) in committed
        )
        latest = {
            posixpath.basename(p): p
            for p in sorted(paths, key=_parse_version_from_path)
        }
        return {path: _parse_version_from_path(path) for path in latest.values()}
