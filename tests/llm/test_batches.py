"""Tests that rows reach Python workers intact, in size-bounded Arrow batches."""

from __future__ import annotations

import pyarrow.compute as pc

from voltscope.llm.batches import (
    BATCH_BYTES_CONFIG_KEY,
    SLICE_BYTES,
    map_batches,
    configure_arrow_batch_size,
)


def test_batch_ends_at_row_that_reaches_byte_limit(spark):
    sizes = [SLICE_BYTES // 8] * 20 + [3 * SLICE_BYTES] + [SLICE_BYTES // 8] * 20
    texts = spark.range(len(sizes), numPartitions=1).selectExpr(
        f"repeat('a', array{tuple(sizes)}[int(id)]) AS text"
    )

    def get_row_sizes(batches):
        return (
            {"sizes": [pc.binary_length(batch["text"]).to_pylist()]}
            for batch in batches
        )

    batches = [
        row.sizes
        for row in map_batches(texts, get_row_sizes, "sizes array<long>").collect()
    ]

    assert [size for batch in batches for size in batch] == sizes
    assert all(sum(batch[:-1]) < SLICE_BYTES for batch in batches)


def test_explicit_batch_size_is_not_overridden(spark, configure):
    configure(BATCH_BYTES_CONFIG_KEY, "16m")

    configure_arrow_batch_size(spark)

    assert spark.conf.get(BATCH_BYTES_CONFIG_KEY) == "16m"
