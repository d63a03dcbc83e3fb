"""Tests for scratch directories and concurrent Spark actions."""

import threading
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest

from skyledger import workspace


def test_scratch_scope_removes_only_its_own_directories(spark):
    def get_data_dir(df) -> Path:
        return Path(df.inputFiles()[0].removeprefix("file://")).parent

    existing_dir = get_data_dir(workspace.materialise(spark.range(1)))
    with workspace.scratch_scope(spark):
        (scoped_df,) = workspace.run_concurrently(
            spark, lambda: workspace.materialise(spark.range(1))
        )
        scoped_dir = get_data_dir(scoped_df)
    assert existing_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert existing_dir.exists() and not scoped_dir.exists()


def test_missing_checkpoint_dir_raises_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.new_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "step"
        )


def test_concurrent_actions_do_not_share_job_properties(spark):
    barrier = threading.Barrier(2)

    def set_and_get_property(value: str) -> str:
        spark.sparkContext.setLocalProperty("owner", value)
        barrier.wait(timeout=60)
        return spark.sparkContext.getLocalProperty("owner")

    actions = (partial(set_and_get_property, value) for value in "ab")
    assert workspace.run_concurrently(spark, *actions) == ["a", "b"]
