"""Group means with confidence intervals: ``(key, n, mean, ci_low, ci_high)``.

Rows with a null key or a non-finite value are skipped. Single-row groups have null interval
bounds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from voltscope.functions.sql import (
    alias_expressions,
    array,
    quote_identifier,
    literal,
    null_unless,
)
from voltscope.functions.statistics import sample_std
from voltscope.operators.frames import aggregate, derive
from voltscope.operators.ordering import value_frequencies, with_cumulative_counts
from voltscope.operators.projection import filter_valid_measurements
from voltscope.runtime import compute_task_count

Batches = Iterator[pa.RecordBatch]

DRAWS_PER_TASK = 10_000_000


def mean_ci(
    df: DataFrame, key: str, value: str, level: float = 0.95, output: str = "mean"
) -> DataFrame:
    """Compute normal-approximation intervals: mean +/- 1.959964 standard errors at 95%."""
    critical_value = round(NormalDist().inv_cdf((1 + level) / 2), 6)
    mean = f"avg({quote_identifier(value)})"
    margin = f"{literal(critical_value)} * {sample_std(quote_identifier(value))} / sqrt(count(*))"
    measures = {
        "n": "count(*)",
        output: mean,
        "ci_low": f"{mean} - {margin}",
        "ci_high": f"{mean} + {margin}",
    }
    return aggregate(filter_valid_measurements(df, key, value), [key], measures)


def mean_ci_bootstrap(
    df: DataFrame,
    key: str,
    value: str,
    level: float = 0.95,
    output: str = "mean",
    resamples: int = 1000,
    seed: int = 42,
    chunk_size: int = 2048,
) -> DataFrame:
    """Compute percentile bootstrap intervals from ``resamples`` resampled means per group.

    Sampling n rows with replacement is equivalent to a multinomial draw over the group's
    frequency table, so the cost scales with the number of distinct values rather than rows.
    The table is split into chunks of at most ``chunk_size`` values that are resampled
    separately, which distributes a large group across many tasks.
    """
    frequencies_df = value_frequencies(
        filter_valid_measurements(df, key, value), key, value
    )
    sums_df = _resampled_sums(frequencies_df, resamples, seed, chunk_size)
    quantiles = array(map(literal, [(1 - level) / 2, (1 + level) / 2]))
    intervals_df = aggregate(
        sums_df, ["_key"], {"_ends": f"percentile(total, {quantiles})"}
    )

    measures = {
        "n": "sum(_n)",
        output: "sum(double(_value) * _n) / sum(_n)",
        "_least": "min(_value)",
        "_greatest": "max(_value)",
    }
    bounds = {
        name: null_unless(
            "n > 1", f"greatest(_least, least(_ends[{index}] / n, _greatest))"
        )
        for index, name in enumerate(["ci_low", "ci_high"])
    }
    stats_df = aggregate(frequencies_df, ["_key"], measures).join(
        intervals_df, ["_key"]
    )
    return stats_df.selectExpr(
        f"_key AS {quote_identifier(key)}",
        "n",
        quote_identifier(output),
        *alias_expressions(bounds),
    )


def _resampled_sums(
    frequencies_df: DataFrame, resamples: int, seed: int, chunk_size: int
) -> DataFrame:
    """Return ``(_key, resample, total)`` by combining the partial sums from each chunk."""
    chunk_keys = ["_key", "_slice", "_chunk"]
    entries = "sort_array(collect_list(struct(double(_value) AS value, _n AS n)))"
    measures = {
        "group_seed": f"shiftrightunsigned(xxhash64({seed}, _key), 1)",
        "start": "min(_below)",
        "total": "max(_total)",
        "values": f"{entries}.value",
        "counts": f"{entries}.n",
    }
    indexed_df = derive(
        with_cumulative_counts(frequencies_df), {"_chunk": f"_serial DIV {chunk_size}"}
    )
    # Chunks are small but expensive to resample, so size tasks by compute cost rather than bytes.
    n_tasks = compute_task_count(frequencies_df.count() * resamples, DRAWS_PER_TASK)
    chunks_df = aggregate(
        indexed_df.repartition(n_tasks, *chunk_keys), chunk_keys, measures
    ).drop(*chunk_keys[1:])

    schema = chunks_df.selectExpr("_key", "CAST(NULL AS array<double>) AS parts").schema
    partial_sums_df = chunks_df.mapInArrow(_make_chunk_resampler(resamples), schema)
    exploded_df = partial_sums_df.selectExpr(
        "_key", "posexplode(parts) AS (resample, part)"
    )
    return aggregate(exploded_df, ["_key", "resample"], {"total": "sum(part)"})


def _make_chunk_resampler(resamples: int) -> Callable[[Batches], Batches]:
    """Build a ``mapInArrow`` function that computes each chunk's partial sum for every resample.

    The functions are nested so that they are serialized by value and can run on executors that
    do not have this package installed.
    """

    def count_draws_below(position: int, total: int, group_seed: int) -> np.ndarray:
        """Count each resample's draws, out of ``total``, in the group's first ``position`` rows.

        The row range is bisected repeatedly, and each split allocates its draws binomially, seeded
        by the midpoint. All chunks therefore compute consistent counts without communicating.
        """
        start, stop = 0, total
        n_below = np.zeros(resamples, np.int64)
        n_in_range = np.full(resamples, total, np.int64)
        while start < position < stop:
            midpoint = (start + stop) // 2
            rng = np.random.default_rng([group_seed, 1, midpoint])
            n_left = rng.binomial(n_in_range, (midpoint - start) / (stop - start))
            if position < midpoint:
                stop, n_in_range = midpoint, n_left
            else:
                start = midpoint
                n_below = n_below + n_left
                n_in_range = n_in_range - n_left
        return n_below + n_in_range if position == stop else n_below

    def compute_partial_sums(
        group_seed: int, start: int, total: int, values: list[float], counts: list[int]
    ) -> np.ndarray:
        stop = start + sum(counts)
        n_draws = count_draws_below(stop, total, group_seed) - count_draws_below(
            start, total, group_seed
        )
        rng = np.random.default_rng([group_seed, 2, start])
        sampled_counts = rng.multinomial(n_draws, np.divide(counts, stop - start))
        return (sampled_counts * values).sum(axis=1)

    def resample(batches: Batches) -> Batches:
        for batch in batches:
            chunks = batch.drop_columns("_key").to_pylist()
            partial_sums = pa.array(
                [compute_partial_sums(**chunk) for chunk in chunks],
                pa.list_(pa.float64()),
            )
            yield pa.record_batch({"_key": batch["_key"], "parts": partial_sums})

    return resample
