"""Change log deduplication to the latest record per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from voltscope.operators.ordering import descending, top_per_group


def latest_per_key(changes: DataFrame, key: str, version: Sequence[str]) -> DataFrame:
    """Return the single latest record for each key, as ordered by the ``version`` columns.

    Each input partition emits one row per key, so this scales to any number of changes per key.
    """
    order = [descending(column) for column in version]
    return top_per_group(changes, [key], order, k=1, output="_place").drop("_place")
