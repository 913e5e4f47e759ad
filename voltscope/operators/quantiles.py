"""Exact quantiles and box plot statistics per group.

Rows are first aggregated to a count per group and value, then ranked in range partitions. No task
ever holds all the rows, or even all the distinct values, of a group. Rows with a null key or
a non-finite value are skipped.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from voltscope.functions.sql import (
    Sql,
    as_double,
    quote_identifier,
    quote_identifiers,
    literal,
    null_unless,
)
from voltscope.operators.frames import aggregate, derive
from voltscope.operators.joins import join_lookup
from voltscope.operators.ordering import value_frequencies, with_cumulative_counts
from voltscope.operators.projection import filter_valid_measurements

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}


def exact_quantiles(
    df: DataFrame, key: str, value: str, probabilities: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Compute linearly interpolated quantiles per group, one column per named probability."""
    frequencies = value_frequencies(
        filter_valid_measurements(df, key, value), key, value
    )
    return _quantiles(frequencies, probabilities).withColumnRenamed("_key", key)


def box_stats(
    df: DataFrame, key: str, value: str, iqr_multiplier: float = 1.5, weight: Sql = "1"
) -> DataFrame:
    """Compute ``n``, quartiles, whiskers and ``n_outliers`` per group.

    The fences lie ``iqr_multiplier`` interquartile ranges beyond the box. A whisker ends at the
    furthest value within its fence, but never inside the box. Values strictly beyond a fence are
    outliers. Each row counts ``weight`` times.
    """
    frequencies = value_frequencies(
        filter_valid_measurements(df, key, value), key, value, weight
    )
    aggregations = {
        "n": "sum(_n)",
        "whisker_low": f"min(least({null_unless('_value >= _low_fence', '_value')}, q1))",
        **{name: f"max({name})" for name in QUARTILES},
        "whisker_high": f"max(greatest({null_unless('_value <= _high_fence', '_value')}, q3))",
        "n_outliers": "sum(IF(_value BETWEEN _low_fence AND _high_fence, 0, _n))",
    }
    with_fences = join_lookup(
        frequencies, _quartiles_with_fences(frequencies, iqr_multiplier), "_key"
    )
    return aggregate(with_fences, ["_key"], aggregations).withColumnRenamed("_key", key)


def box_outliers(
    df: DataFrame, key: str, value: str, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Return rows strictly outside their group's IQR fences, with ``side`` 'low' or 'high'."""
    valid_rows = filter_valid_measurements(df, key, value)
    quartiles = _quartiles_with_fences(
        value_frequencies(valid_rows, key, value), iqr_multiplier
    )
    fences = quartiles.selectExpr(
        f"_key AS {quote_identifier(key)}", "_low_fence", "_high_fence"
    )
    return (
        join_lookup(valid_rows, fences, key)
        .where(f"{quote_identifier(value)} NOT BETWEEN _low_fence AND _high_fence")
        .selectExpr(
            *quote_identifiers(df.columns),
            f"IF({quote_identifier(value)} < _low_fence, 'low', 'high') AS side",
        )
    )


def _quartiles_with_fences(frequencies: DataFrame, iqr_multiplier: float) -> DataFrame:
    margin = f"{literal(float(iqr_multiplier))} * (q3 - q1)"
    fences = {"_low_fence": f"q1 - {margin}", "_high_fence": f"q3 + {margin}"}
    return derive(_quantiles(frequencies, QUARTILES), fences)


def _quantiles(frequencies: DataFrame, probabilities: Mapping[str, float]) -> DataFrame:
    aggregations = {
        name: _interpolate_quantile(probability)
        for name, probability in probabilities.items()
    }
    return aggregate(with_cumulative_counts(frequencies), ["_key"], aggregations)


def _interpolate_quantile(probability: float) -> Sql:
    """Build SQL for the value at zero-based position ``(n - 1) * probability`` in a sorted group."""
    position = f"(_total - 1) * {literal(float(probability))}"
    lower, upper = (
        f"max({null_unless(f'_below <= {round_fn}({position})', as_double('_value'))})"
        for round_fn in ("floor", "ceil")
    )
    return f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"
