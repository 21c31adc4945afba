"""A directory of Parquet tables used to share results between jobs."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from navmill.errors import InputError
from navmill.runtime import map_concurrently, create_work_dir
from navmill.sources.files import (
    VERSIONS_DIR,
    HadoopFileSystem,
    new_staging_path,
    resolve_published_path,
    commit_staged_output,
)
from navmill.sources.versioned import AppendOnlyTable, VersionedTable


class Warehouse:
    """Tables stored as ``<root>/<name>``.

    ``views`` override stored tables, so a job can run directly on DataFrames without its upstream
    jobs having written their output.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        views: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._views = dict(views or {})
        self._schemas: dict[str, StructType] = {}
        self._files = HadoopFileSystem(spark, root)

    def path(self, name: str) -> str:
        """Return the table's directory path."""
        return f"{self.root}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the table is readable, ignoring output from interrupted writes."""
        return name in self._views or self._files.is_complete(self._location(name))

    def require(self, *names: str) -> list[DataFrame]:
        """Return the named tables, or raise ``InputError`` listing all that are missing."""
        missing = [name for name in names if not self.has(name)]
        if missing:
            raise InputError(f"Missing tables in {self.root}: {', '.join(missing)}")
        return [
            self._views[name] if name in self._views else self._scan(name)
            for name in names
        ]

    def read(self, name: str) -> DataFrame:
        """Read a table by name."""
        return self.require(name)[0]

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and read it back. ``df`` may derive from the table it replaces."""
        return self.write_all(**{name: df})[0]

    def write_all(self, **tables: DataFrame) -> list[DataFrame]:
        """Write independent tables concurrently and read them back.

        All tables are staged before any is committed, so a failed write changes no existing table.
        """
        staging = {name: new_staging_path(self.path(name)) for name in tables}
        map_concurrently(
            self.spark, lambda name: tables[name].write.parquet(staging[name]), tables
        )
        for name, staging_path in staging.items():
            commit_staged_output(self.spark, staging_path, self.path(name))
        return [self._written(name, df.schema) for name, df in tables.items()]

    def versioned(
        self, name: str, schema: str, partition: str | None = None
    ) -> VersionedTable:
        """Return a versioned table that supports repeated updates."""
        return VersionedTable(self.spark, self.path(name), schema, partition)

    def log(self, name: str, schema: str) -> AppendOnlyTable:
        """Return an append-only table."""
        return AppendOnlyTable(self.spark, self.path(name), schema)

    def row_counts(self, names: Iterable[str]) -> DataFrame:
        """Read each table and return its ``table_name`` and ``row_count``."""
        names = list(names)
        counts = (
            table.select(lit(name).alias("table_name"), count("*").alias("row_count"))
            for name, table in zip(names, self.require(*names))
        )
        return reduce(DataFrame.unionByName, counts)

    def create_views(self) -> None:
        """Register each stored table as a temporary view of the same name for ``spark.sql``."""
        paths = self._files.glob(f"{self.root}/*") + self._files.glob(
            f"{self.root}/{VERSIONS_DIR}/*"
        )
        for name in filter(self.has, {path.rpartition("/")[2] for path in paths}):
            self._scan(name).createOrReplaceTempView(f"`{name}`")

    def _location(self, name: str) -> str:
        return resolve_published_path(self.spark, self.path(name))

    def _written(self, name: str, schema: StructType) -> DataFrame:
        self._views.pop(name, None)
        self._schemas[name] = schema
        return self._scan(name)

    def _scan(self, name: str) -> DataFrame:
        return self.spark.read.load(
            self._location(name), "parquet", self._schemas.get(name)
        )


def create_temp_warehouse(spark: SparkSession, **views: DataFrame) -> Warehouse:
    """Create an empty warehouse in the shared work directory, deleted on application exit."""
    return Warehouse(spark, create_work_dir(spark, "warehouse"), views)
