"""Tests for the shared folder, checkpointing, caching and concurrency."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tests.comparison import assert_rows_equal
from voltscope import runtime


def test_work_folders_are_under_session_shared_folder(spark):
    unique_dirs = {runtime.new_work_folder(spark, "job") for _ in range(2)}
    stable_dirs = {
        runtime.get_work_folder(spark, "job", key) for key in ("a", "a", "b")
    }

    assert len(unique_dirs) == len(stable_dirs) == 2
    assert all(
        path.startswith(runtime.get_shared_folder(spark))
        for path in unique_dirs | stable_dirs
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(SimpleNamespace(sparkContext=sc, conf={}))


def test_materialize_checkpoints_to_files_without_persisting_on_executors(spark):
    runtime.get_shared_folder(spark)
    sc = spark.sparkContext
    checkpoint_dir = Path(urlparse(sc.getCheckpointDir()).path)
    files_before = set(checkpoint_dir.iterdir())
    persisted_before = set(sc._jsc.getPersistentRDDs())

    df = runtime.materialize(
        spark.range(9).selectExpr("reflect('java.lang.Math', 'random')")
    )

    assert_rows_equal(df.repartition(2), df.collect())
    assert set(checkpoint_dir.iterdir()) - files_before
    assert set(sc._jsc.getPersistentRDDs()) <= persisted_before


def test_cached_dataframe_is_unpersisted_after_failure(spark):
    with pytest.raises(InterruptedError), runtime.cached(spark.range(3)) as df:
        assert df.storageLevel.useMemory
        raise InterruptedError

    assert not df.storageLevel.useMemory


def test_concurrent_task_failure_propagates_to_caller(spark):
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(
            spark, {"fine": spark.range(3).count, "broken": lambda: 1 / 0}
        )
