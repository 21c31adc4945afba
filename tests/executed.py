"""Helpers for inspecting Spark's final physical plans and execution metrics."""

import contextlib
import io
import re
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession


def get_final_plan(df: DataFrame, mode: str = "simple") -> str:
    """Execute ``df`` and return its final adaptive plan with expression IDs removed."""
    df.collect()
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return re.sub(r"#\d+L?", "", output.getvalue().split("== Initial Plan ==")[0])


def get_max_shuffle_rows(df: DataFrame) -> float:
    """Return the row count of the largest shuffle in ``df``, to three significant digits."""
    counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([\d.E+]+)", get_final_plan(df, "formatted")
    )
    return max(map(float, counts))


def count_scheme_partitions(df: DataFrame) -> int:
    """Return the partition count that ``df`` uses when repartitioning by ``scheme_code``."""
    return int(
        re.search(
            r"hashpartitioning\(scheme_code, (\d+)\), REPARTITION", get_final_plan(df)
        )[1]
    )


@contextlib.contextmanager
def tasks_by_stage(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the task count of each stage run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    task_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = map(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    task_counts += [
        stage.numTasks for stage in stages if stage and stage.numCompletedTasks
    ]
