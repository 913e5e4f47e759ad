"""Streaming reader and deduplication helpers for the change feed."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from voltscope.functions.sql import Sql
from voltscope.registry.schema import FEED_SCHEMA

DEFAULT_BATCH_BYTES = 8 * 2**30


def read_feed(
    spark: SparkSession, path: str, batch_bytes: int = DEFAULT_BATCH_BYTES
) -> DataFrame:
    """Read Parquet files from a directory or glob pattern as a stream.

    Each micro-batch reads up to ``batch_bytes``, but always at least one file, so a backlog is
    processed in batches of bounded size.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    # By default, Spark ignores files with a timestamp over a week older than the newest file's.
    return reader.options(maxBytesPerTrigger=batch_bytes, maxFileAge="36500d").parquet(
        path
    )


def deduplicate_messages(messages_df: DataFrame, *columns: Sql) -> DataFrame:
    """Deduplicate by ``message_id``, selecting only the ID and ``columns`` before the shuffle.

    Duplicates can arrive arbitrarily late, so there is no watermark and the state store retains
    every message ID. Filter the stream first to limit state size.
    """
    projected_df = messages_df.selectExpr("message_id", *columns)
    return deduplicate_within_arrow_batches(projected_df, "message_id").dropDuplicates(
        ["message_id"]
    )


def deduplicate_within_arrow_batches(
    df: DataFrame, key: str, version: Sequence[str] = ()
) -> DataFrame:
    """Keep one row per key in each Arrow batch, choosing the highest ``version`` if given.

    Spark pre-aggregates before the shuffle for batch queries, but not for streams, where a
    heavily skewed key would send all of its rows to a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if version:
                batch = batch.sort_by([(column, "descending") for column in version])
            _, first_indices = np.unique(batch[key], return_index=True)
            yield batch.take(first_indices)

    return df.mapInArrow(deduplicate_batches, df.schema)
