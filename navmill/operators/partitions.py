"""Repartitioning helpers that scale the partition count with the input size."""

from pyspark.sql import DataFrame

from navmill.runtime import planned_with

# About a million NAV rows in Parquet, which need roughly 100 MB of memory per sort.
INPUT_BYTES_PER_TASK = 4 << 20
# When packed by week, four times as many rows use about the same memory in a hash aggregate.
INPUT_BYTES_PER_AGGREGATE_TASK = 16 << 20


def _input_bytes(df: DataFrame) -> int:
    """Return the total size of the source files of ``df``, ignoring sources of unknown size."""
    plan = df._jdf.queryExecution().optimizedPlan()
    sources = plan.collectLeaves()
    sizes = (sources.apply(n).stats().sizeInBytes() for n in range(sources.size()))
    return sum(size for size in sizes if size < plan.conf().defaultSizeInBytes())


def _estimate_partition_count(rows: DataFrame) -> int | None:
    """Estimate the partition count for ``rows``, or return ``None`` if the input is small."""
    spark = rows.sparkSession
    num_partitions = _input_bytes(rows) // INPUT_BYTES_PER_TASK
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if num_partitions <= min(shuffle_partitions, spark.sparkContext.defaultParallelism):
        return None
    return max(num_partitions, shuffle_partitions)


def repartition_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` so that larger inputs get more partitions rather than larger ones.

    Adaptive query execution sizes partitions by compressed shuffle bytes, which greatly understates
    memory use, so it only chooses the count for small inputs. Larger inputs get at least
    ``spark.sql.shuffle.partitions`` partitions; with fewer, a join on ``key`` would shuffle again.
    """
    num_partitions = _estimate_partition_count(rows)
    return (
        rows.repartition(num_partitions, key)
        if num_partitions
        else rows.repartition(key)
    )


def repartition_aggregate_by_key(aggregated: DataFrame, key: str) -> DataFrame:
    """Repartition like :func:`repartition_by_key`, also scaling scan and aggregation parallelism.

    An aggregation's shuffle can only be sized through Spark config, since repartitioning first would
    shuffle rows before partial aggregation. For large inputs, it is therefore planned separately.
    """
    if not (num_partitions := _estimate_partition_count(aggregated)):
        return aggregated.repartition(key)
    parallelism = aggregated.sparkSession.sparkContext.defaultParallelism
    agg_partitions = str(
        max(_input_bytes(aggregated) // INPUT_BYTES_PER_AGGREGATE_TASK, parallelism)
    )
    conf = {
        "spark.sql.files.minPartitionNum": agg_partitions,
        "spark.sql.shuffle.partitions": agg_partitions,
    }
    return planned_with(aggregated, conf).repartition(num_partitions, key)
