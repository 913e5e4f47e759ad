"""Helpers for running NumPy and Arrow code in Spark tasks on batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Columns = dict[str, Any]

SLICE_BYTES = 4 * 2**20
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


class EncodedWords(NamedTuple):
    """Dictionary-encoded words. Text ``i`` consists of ``codes[offsets[i]:offsets[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Stream each partition through ``func``, which yields columns matching ``schema``."""
    configure_arrow_batch_size(df.sparkSession)
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_partition(batches):
        yield from (
            pa.RecordBatch.from_pydict(columns, arrow_schema)
            for columns in func(batches)
        )
        release_memory()

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    column: str = "text",
) -> DataFrame:
    """Apply ``func`` to slices of whole rows, each with about ``SLICE_BYTES`` of text."""
    return map_batches(
        df, lambda batches: map(func, slice_text_batches(batches, column)), schema
    )


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group. The caller must ensure that each group fits in memory."""
    configure_arrow_batch_size(df.sparkSession)
    arrow_schema = ddl_to_arrow_schema(schema)
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.Table.from_pydict(func(group), arrow_schema), schema
    )


def map_cogroups(
    df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Like ``map_groups``, but cogroup ``df`` with ``other_df`` and pass both to ``func``."""
    configure_arrow_batch_size(df.sparkSession)
    arrow_schema = ddl_to_arrow_schema(schema)
    # Re-alias the columns to avoid ambiguous references when one side derives from the other.
    left, right = (side.toDF(*side.columns).groupBy(*keys) for side in (df, other_df))
    return left.cogroup(right).applyInArrow(
        lambda group, other_group: pa.Table.from_pydict(
            func(group, other_group), arrow_schema
        ),
        schema,
    )


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``SLICE_BYTES``, unless the session already sets a limit.

    A task holds several off-heap copies of a batch, and executors have too little memory overhead
    for Spark's default of 64 MB. A row that exceeds the limit is still sent without being split.
    """
    if BATCH_BYTES_CONFIG_KEY not in spark.conf.getAll:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, SLICE_BYTES)


def release_memory() -> None:
    """Release unused memory to the OS; a reused worker would otherwise retain it across jobs."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], column: str, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries, so a slice exceeds ``slice_bytes`` by at most one text."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        starts = np.flatnonzero(
            run_start_mask(lengths_to_offsets(sizes)[:-1] // slice_bytes)
        )
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)
            release_memory()


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.dictionary_encode()
    offsets = lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()]
    return EncodedWords(
        encoded.dictionary, encoded.indices.to_numpy()[is_word], offsets
    )


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their byte offsets."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    return (
        np.frombuffer(pa.concat_arrays([texts]).buffers()[2], np.uint8, offsets[-1]),
        offsets,
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    mask = np.ones(len(values), dtype=bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def to_long_list_array(arrays: Sequence[np.ndarray]) -> pa.Array:
    """Build an ``array<long>`` column with one row per input array."""
    values = np.concatenate([np.empty(0, np.int64), *arrays])
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(array) for array in arrays]), values
    )
