"""Utilities for Spark session setup, the shared working directory and concurrent actions."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from navmill.errors import InputError
from navmill.sources.files import HadoopFileSystem

# Settings that are fixed when the session starts.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    # The jobs share most of their stages. These settings let them reuse cached generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Tuning defaults that the cluster or spark-submit can override. They do not affect results.
DEFAULT_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # NAVs are packed by week before the shuffle, so even a small partition justifies its own task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Fit 40 years of one scheme's daily NAVs in the window operator's in-memory buffer.
    "spark.sql.windowExec.buffer.in.memory.threshold": "16384",
    # One sketch per month of history fits in memory, so avoid the sort-based aggregation fallback.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "512",
    # The streams accept arbitrarily late data, so keep their state on disk instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MAX_CONCURRENT_ACTIONS = 8

_SETTINGS_LOCK = threading.Lock()

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings; ``spark-submit`` supplies the rest."""
    builder = SparkSession.builder.appName("navmill")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in DEFAULT_SETTINGS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named in ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise InputError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="navmill-"))
    return sc.getCheckpointDir()


def create_work_dir(spark: SparkSession, label: str) -> str:
    """Create a subdirectory of the shared directory. It is deleted when the application exits."""
    path = f"{get_shared_dir(spark)}/navmill-{label}-{uuid.uuid4().hex}"
    HadoopFileSystem(spark, path).make_temporary(path)
    return path


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query, unless the session already configures it.

    Otherwise, shuffle files accumulate across steps until garbage collection triggers cleanup.
    """
    if spark.conf.get(SHUFFLE_CLEANUP_KEY, None) is not None:
        yield
        return
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP_KEY)


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to Parquet in the shared directory and read it back.

    Like ``checkpoint()``, this truncates the lineage and survives executor loss. It also enables
    downstream column pruning and gives Spark accurate size statistics for join planning.
    """
    spark = frame.sparkSession
    path = create_work_dir(spark, "step")
    with _shuffle_cleanup_enabled(spark):
        frame.write.mode("append").parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings``. A lock stops threads from restoring each other's values."""
    with _SETTINGS_LOCK:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def planned_with(frame: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Pin the physical plan of ``frame``, applying ``settings`` only during this call.

    Only broadcasts run eagerly. Nothing is persisted and rows stay in the JVM, but neither later
    transformations nor adaptive query execution can change the plan. Pass dates as numbers,
    since Java's hybrid Julian-Gregorian calendar skips ten days in October 1582.
    """
    spark = frame.sparkSession
    required_settings = {
        "spark.sql.adaptive.enabled": "false",
        SHUFFLE_CLEANUP_KEY: "false",
    }
    with _override_settings(spark, {**settings, **required_settings}):
        jvm_rdd = frame._jdf.rdd()
    return DataFrame(
        spark._jsparkSession.createDataFrame(jvm_rdd, frame._jdf.schema()), spark
    )


class ScratchTable:
    """Like :func:`materialize`, but for repeated steps: each result overwrites the previous one."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._path = f"{create_work_dir(spark, 'scratch')}/rows"

    def hold(self, frame: DataFrame) -> DataFrame:
        """Overwrite the scratch table with ``frame`` and read it back."""
        with _shuffle_cleanup_enabled(frame.sparkSession):
            frame.write.mode("overwrite").parquet(self._path)
        return self._spark.read.schema(frame.schema).parquet(self._path)


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently so that small jobs do not leave cores idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
