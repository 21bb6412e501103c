"""Tests for scratch space, checkpoints and background actions."""

from threading import Event
from types import SimpleNamespace

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from loopwatch import runtime


def session_without_checkpoint_dir(master):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda _: None
    )
    return SimpleNamespace(sparkContext=context, conf={})


def test_scratch_path_uses_configured_checkpoint_dir():
    spark = session_without_checkpoint_dir("yarn")
    spark.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert runtime.new_scratch_path(spark, "store").startswith(
        "hdfs:///shared/loopwatch-store-"
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://master:7077", "local-cluster[2,1,1024]"]
)
def test_shared_dir_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(session_without_checkpoint_dir(master))


def test_metrics_are_recomputed_when_observation_times_out(spark, monkeypatch):
    unblock_event = Event()
    monkeypatch.setattr(Observation, "get", property(lambda _: unblock_event.wait()))
    monkeypatch.setattr(runtime, "_EVENT_SECONDS", 0.1)
    _, metrics = runtime.materialize_with_metrics(spark.range(5), total=F.sum("id"))
    unblock_event.set()
    assert metrics.total == 10


def test_background_exception_propagates_to_caller(spark):
    with pytest.raises(ZeroDivisionError), runtime.meanwhile(spark, lambda: 1 / 0):
        pass
