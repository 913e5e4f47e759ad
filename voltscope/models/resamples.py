"""Bootstrap resamples of training rows, each aggregated into weighted cells.

A cell is a distinct combination of feature values. Each row appears in each resample a Poisson(1)
number of times, as in MLlib's random forests. A tree needs only the count and mean label of the
sampled rows in each cell, so one pass over the rows covers all levels of all trees.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from voltscope.functions.sql import alias_expressions, unquoted
from voltscope.models.cells import LABEL, VECTOR, WEIGHT, Cells
from voltscope.operators.frames import aggregate
from voltscope.runtime import materialize, compute_task_count

Batches = Iterator[pa.RecordBatch]

DRAW_BATCH_SIZE = 100_000
# Each materialized cell stores two sums (16 bytes in total) per resample.
SUMS_PER_TASK = 2_000_000


class CellSizes(NamedTuple):
    """The total row count, the number of cells and the row count of the largest cell."""

    n_rows: int
    n_cells: int
    fullest: int


def cell_sizes(rows: Cells) -> CellSizes:
    """Count the output rows of ``cell_per_row`` by feature values. The input must not be empty."""
    _, assembler = rows.feature_stages
    counts = rows.frame.groupBy(*assembler.getInputCols()).count()
    return CellSizes(*counts.selectExpr("sum(count)", "count(*)", "max(count)").first())


def bootstrap_cells(
    rows: Cells, sizes: CellSizes, n_resamples: int, seed: int, rows_per_task: int
) -> list[DataFrame]:
    """Return each cell's vector, count and mean label for each resample of ``cell_per_row`` output.

    Rows are partitioned by cell to minimize shuffled partial sums, and skewed cells are salted
    across several tasks. Partitions are sorted so that sampling is deterministic on task retry.
    """
    _, assembler = rows.feature_stages
    feature_cols = {
        f"x{i}": column for i, column in enumerate(assembler.getInputCols())
    }
    salt = f"pmod(spark_partition_id(), {compute_task_count(sizes.fullest, rows_per_task)})"
    partitioned_df = (
        rows.frame.selectExpr(
            *alias_expressions(feature_cols), LABEL, f"{salt} AS salt"
        )
        .repartition(
            compute_task_count(sizes.n_rows, rows_per_task), *feature_cols, "salt"
        )
        .drop("salt")
        .sortWithinPartitions(*feature_cols, LABEL)
    )
    schema_fields = [
        *(f"{name} double" for name in feature_cols),
        "n array<bigint>",
        "y array<double>",
    ]
    partial_sums = partitioned_df.mapInArrow(
        _make_row_resampler(n_resamples, seed), ", ".join(schema_fields)
    )
    exploded_df = partial_sums.selectExpr(
        *feature_cols, "posexplode(arrays_zip(n, y)) AS (resample, part)"
    )
    sums = aggregate(
        exploded_df,
        [*feature_cols, "resample"],
        {"n": "sum(part.n)", "y": "sum(part.y)"},
    )

    entries = "sort_array(collect_list(struct(resample, n, y)))"
    sums_by_cell = sums.repartition(
        compute_task_count(sizes.n_cells * n_resamples, SUMS_PER_TASK), *feature_cols
    )
    arrays_df = aggregate(
        sums_by_cell, list(feature_cols), {"n": f"{entries}.n", "y": f"{entries}.y"}
    )
    renamed_df = arrays_df.sortWithinPartitions(*feature_cols).toDF(
        *map(unquoted, feature_cols.values()), "n", "y"
    )
    cells = materialize(assembler.transform(renamed_df))
    return [
        cells.where(f"n[{i}] > 0").selectExpr(
            VECTOR, f"double(n[{i}]) AS {WEIGHT}", f"y[{i}] / n[{i}] AS {LABEL}"
        )
        for i in range(n_resamples)
    ]


def _make_row_resampler(n_resamples: int, seed: int) -> Callable[[Batches], Batches]:
    """Build a mapper that yields each resample's count and label sum per run of equal features.

    The function is nested so that it is pickled by value and executors do not need this package.
    """
    chunk_size = math.ceil(DRAW_BATCH_SIZE / n_resamples)

    def resample(batches: Batches) -> Batches:
        rng = np.random.default_rng([seed % 2**64, TaskContext.get().partitionId()])
        chunks = (
            batch.slice(offset, chunk_size)
            for batch in batches
            for offset in range(0, len(batch), chunk_size)
        )
        for chunk in chunks:
            features = chunk.drop_columns(LABEL)
            values = np.column_stack(features.columns)
            group_starts = np.flatnonzero(
                np.append(True, (values[1:] != values[:-1]).any(axis=1))
            )
            # Sampling a Poisson number of uniform indices gives every (resample, row) slot an
            # independent Poisson count, and is much faster than sampling each count separately.
            n_slots = n_resamples * len(chunk)
            sampled_indices = rng.integers(n_slots, size=rng.poisson(n_slots))
            counts = np.bincount(sampled_indices, minlength=n_slots).reshape(
                n_resamples, -1
            )
            output_batch = features.take(group_starts)
            for name, terms in (("n", counts), ("y", counts * chunk[LABEL].to_numpy())):
                sums = np.add.reduceat(terms, group_starts, axis=1)
                output_batch = output_batch.append_column(name, pa.array(list(sums.T)))
            yield output_batch

    return resample
