"""Spark session utilities for shared storage, checkpointing and concurrent jobs."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor, as_completed
from contextlib import contextmanager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Key = TypeVar("Key")
Result = TypeVar("Result")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_SETTING = "spark.sql.shuffle.partitions"


def build_session(app_name: str, conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session, leaving master, memory and partitioning to ``spark-submit``.

    In local mode, shuffles default to one partition per core unless configured otherwise.
    """
    defaults = {
        "spark.ui.enabled": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Capturing the call site adds milliseconds to every column expression.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map={**defaults, **(conf or {})}).getOrCreate()
    if _is_local(spark) and SHUFFLE_SETTING not in spark.conf.getAll:
        spark.conf.set(SHUFFLE_SETTING, spark.sparkContext.defaultParallelism)
    return spark


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder. A cluster must name one,
    because a folder on one machine is invisible to the others and is lost with it.
    """
    sc = spark.sparkContext
    configured_path = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_path and not _is_local(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder on shared storage"
            )
        sc.setCheckpointDir(configured_path or tempfile.mkdtemp(prefix="voltscope-"))
    return configured_path or sc.getCheckpointDir()


def get_work_folder(spark: SparkSession, prefix: str, subject: str) -> str:
    """Return a deterministic path under the shared folder for ``prefix`` and ``subject``."""
    subject_hash = uuid.uuid5(uuid.NAMESPACE_URL, subject).hex
    return f"{get_shared_folder(spark).rstrip('/')}/voltscope/{prefix}-{subject_hash}"


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return get_work_folder(spark, prefix, subject=uuid.uuid4().hex)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before adaptive coalescing."""
    return int(spark.conf.get(SHUFFLE_SETTING))


def compute_task_count(n_items: int, items_per_task: int) -> int:
    """Return the number of tasks (at least one) needed for about ``items_per_task`` items each."""
    return max(1, math.ceil(n_items / items_per_task))


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the block. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def small_frame(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow so that no Python worker is needed."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(
    spark: SparkSession,
    tasks: Mapping[Key, Callable[[], Result]],
    parallelism: int | None = None,
) -> dict[Key, Result]:
    """Run independent sequences of Spark jobs concurrently, submitting them in the order given.

    Tasks inherit the caller's job group and tags, so they can be cancelled through either. On
    failure, pending tasks are cancelled and the exception is raised once running tasks finish.
    """
    with ThreadPoolExecutor(max_workers=parallelism or len(tasks) or 1) as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(task))
            for key, task in tasks.items()
        }
        try:
            for future in as_completed(futures.values()):
                future.result()
        finally:
            pool.shutdown(cancel_futures=True)
    return {key: future.result() for key, future in futures.items()}


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")
