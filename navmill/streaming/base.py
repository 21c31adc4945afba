"""Base class for the streaming jobs.

Late prices must be processed regardless of age, so no job sets a watermark. Writes are versioned
by micro-batch ID, which makes them idempotent when Spark replays a batch after a restart.
"""

import posixpath
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from navmill.runtime import ScratchTable
from navmill.sources import schemas
from navmill.sources.warehouse import Warehouse


class StreamJob(ABC):
    """Reads incoming Parquet files and maintains tables under ``root``.

    The checkpoint is also stored under ``root``; restart the job with the same root to resume it.
    """

    input_columns: schemas.Columns
    output_mode = "append"

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.warehouse = Warehouse(spark, root)
        self._scratch = ScratchTable(spark)

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operations."""
        return stream

    @abstractmethod
    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of :meth:`transform` to the stored tables. May be replayed."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current snapshot of the job's main output table."""

    def start(
        self, source: str, every: str | None = None, files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Poll ``source`` at trigger interval ``every`` (e.g. '1 minute'), else until caught up."""
        reader = self.spark.readStream.schema(schemas.to_ddl(self.input_columns))
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.transform(reader.parquet(_to_glob_pattern(source)))
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.warehouse.path("_checkpoint"))
            .trigger(**trigger)
            .foreachBatch(self.update)
            .start()
        )

    def catch_up(self, source: str, files_per_batch: int | None = None) -> DataFrame:
        """Process the files that have arrived since the last run, and return the result."""
        self.start(source, files_per_batch=files_per_batch).awaitTermination()
        return self.result()

    def _land(self, batch: DataFrame) -> DataFrame:
        """Materialize a micro-batch as a table of known size that batch queries can reuse."""
        return self._scratch.hold(batch)


def _to_glob_pattern(source: str) -> str:
    """Convert a single-file path to a glob, as the file source needs a directory or a glob."""
    parent, name = posixpath.split(source.rstrip("/"))
    return (
        posixpath.join(parent, f"{{{name}}}") if name.endswith(".parquet") else source
    )
