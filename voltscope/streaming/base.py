"""Base classes for change feed jobs, handling storage paths, checkpoints and triggers."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from voltscope.runtime import SHUFFLE_SETTING

# Deduplication state (every message ID seen) outgrows the heap, so use RocksDB unless the session
# overrides it. With changelog checkpointing, each micro-batch uploads only its own changes.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Prevents jobs that start concurrently from overwriting each other's session config.
_QUERY_START_LOCK = threading.Lock()


class FeedJob(ABC):
    """A change feed job that keeps its checkpoint and tables in one folder on shared storage.

    A job created with an earlier job's folder resumes from that job's checkpoint.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def start(
        self, feed: DataFrame, every: str | None = None, partitions: int | None = None
    ) -> StreamingQuery:
        """Start the streaming query.

        ``every`` is a trigger interval such as '1 minute'. Without it, the query processes all
        available data and stops. ``partitions`` overrides the session's shuffle partition count.
        For stateful queries, Spark fixes this count on the first start and never adapts it.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self._writer(self._prepare(feed)).trigger(**trigger)
        overrides = {SHUFFLE_SETTING: str(partitions)} if partitions else {}
        with _QUERY_START_LOCK, _override_stream_settings(self.spark, overrides):
            return writer.option(
                "checkpointLocation", f"{self.folder}/checkpoint"
            ).start()

    def catch_up(self, feed: DataFrame, partitions: int | None = None) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(feed, partitions=partitions).awaitTermination()
        return self.result()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output table as of the last completed micro-batch."""

    @abstractmethod
    def _prepare(self, feed: DataFrame) -> DataFrame:
        """Transform the feed into the streaming DataFrame to write."""

    @abstractmethod
    def _writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a stream writer for ``df``, configured with the job's sink."""


class AppendJob(FeedJob):
    """Appends rows to a Parquet table. Spark's file sink provides exactly-once semantics."""

    def result(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/table")

    def _writer(self, df: DataFrame) -> DataStreamWriter:
        return df.writeStream.format("parquet").option("path", f"{self.folder}/table")


class UpdateJob(FeedJob):
    """Updates stored tables on each micro-batch using ``foreachBatch``.

    After a restart Spark may replay the last batch with the same batch ID, so ``_apply`` must be
    idempotent for a given ID.
    """

    @abstractmethod
    def _apply(self, batch_df: DataFrame, batch_id: int) -> bool:
        """Apply a micro-batch to the tables; return ``False`` if its rows were already applied."""

    def _writer(self, df: DataFrame) -> DataStreamWriter:
        return df.writeStream.foreachBatch(self._process)

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self._apply(batch_df, batch_id):
            # Force evaluation, because streaming state advances only if the batch is computed.
            batch_df.write.format("noop").mode("append").save()


@contextmanager
def _override_stream_settings(
    spark: SparkSession, overrides: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override the session config, which a streaming query copies when it starts."""
    old_conf = spark.conf.getAll
    defaults = {
        name: value
        for name, value in STATE_STORE_DEFAULTS.items()
        if name not in old_conf
    }
    stream_conf = {**defaults, **overrides}
    for name, value in stream_conf.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in stream_conf:
            if name in old_conf:
                spark.conf.set(name, old_conf[name])
            else:
                spark.conf.unset(name)
