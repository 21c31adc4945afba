"""Tests for the shared working directory and per-plan config overrides."""

from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from navmill import runtime
from navmill.errors import InputError
from tests import executed


def mock_cluster_session(**settings):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_cluster_uses_configured_checkpoint_dir():
    session = mock_cluster_session(**{"spark.checkpoint.dir": "hdfs:///shared/"})
    assert runtime.get_shared_dir(session) == "hdfs:///shared"


def test_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(mock_cluster_session())


def test_materialize_writes_to_shared_dir(spark):
    df = runtime.materialize(spark.range(3))
    assert df.count() == 3
    assert all(
        runtime.get_shared_dir(spark).split(":")[-1] in file for file in df.inputFiles()
    )


def test_planned_with_scopes_conf_to_plan_and_is_lazy(spark):
    original_conf = spark.conf.getAll
    distinct_df = spark.range(0, 100, 1, 2).selectExpr("id % 20").distinct()
    with executed.tasks_by_stage(spark) as planning_tasks:
        planned_df = runtime.planned_with(
            distinct_df, {"spark.sql.shuffle.partitions": "13"}
        )
    assert spark.conf.getAll == original_conf
    with executed.tasks_by_stage(spark) as action_tasks:
        assert len(planned_df.collect()) == 20
    assert (planning_tasks, sorted(action_tasks)) == ([], [2, 13])


def test_planned_with_restores_conf_on_failure(spark):
    original_conf = spark.conf.getAll
    failing_df = spark.range(3).filter("assert_true(id < 0, 'no such scheme') IS NULL")
    joined_df = spark.range(3).join(failing_df.hint("broadcast"), "id")
    with pytest.raises((PySparkException, Py4JJavaError), match="no such scheme"):
        runtime.planned_with(joined_df, {"spark.sql.shuffle.partitions": "13"})
    assert spark.conf.getAll == original_conf
