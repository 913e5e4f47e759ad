"""Single-pass, fixed-memory approximations of aggregates that would need a large shuffle."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltscope.functions.sql import (
    Sql,
    alias_expressions,
    as_double,
    quote_identifier,
    quote_identifiers,
    literal,
)
from voltscope.operators.frames import aggregate, aggregate_to_rows, derive
from voltscope.operators.projection import filter_not_null, filter_valid_measurements

# 2**14 HyperLogLog registers: 8 KB per sketch and a standard error of about 0.8%.
HLL_PRECISION = 14
# Whole-table sketches are merged in this many groups first, so that no task receives one
# sketch from every input partition.
MERGE_GROUPS = 64
# A frequent-items sketch tracking m items over n rows has a count error of at most this * n / m.
FREQUENT_ITEMS_ERROR = 3.5


def approx_distinct_counts(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Estimate each column's distinct count, counting null as a value."""
    aliases = {name: f"_{index}" for index, name in enumerate(columns or df.columns)}
    hashes = df.selectExpr(
        *alias_expressions(
            {column: _hash_column(name) for name, column in aliases.items()}
        )
    )
    sketches = {column: _distinct_sketch(column) for column in hashes.columns}
    rows = [
        {"column_name": literal(name), "approx_distinct": _merged_estimate(column)}
        for name, column in aliases.items()
    ]
    return aggregate_to_rows(
        aggregate(_with_merge_group(hashes), ["_merge_group"], sketches), rows
    )


def approx_distinct_cube(df: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    """Compute exact ``n_rows`` and ``approx_distinct`` of ``column`` over the cube of ``by``.

    A null key marks a subtotal over that key, so input rows with a null key are excluded. Sketches
    are built once at the finest grain and merged for the subtotals.
    """
    hashes = derive(filter_not_null(df, *by), {"_hash": _hash_column(column)})
    base_sketches = aggregate(
        hashes, by, {"_n": "count(*)", "_sketch": _distinct_sketch("_hash")}
    )
    totals = {"n_rows": "sum(_n)", "approx_distinct": _merged_estimate("_sketch")}
    return base_sketches.cube(*quote_identifiers(by)).agg(
        *map(F.expr, alias_expressions(totals))
    )


def approx_quartiles(
    df: DataFrame, key: str, value: str, accuracy: int = 2000
) -> DataFrame:
    """Return ``n`` and quartiles per non-null key, with a rank error of at most ``n / accuracy``."""
    quartiles = f"percentile_approx({as_double(quote_identifier(value))}, array(0.25, 0.5, 0.75), {accuracy})"
    aggregations = {f"q{index + 1}": f"{quartiles}[{index}]" for index in range(3)}
    return aggregate(
        filter_valid_measurements(df, key, value),
        [key],
        {"n": "count(*)", **aggregations},
    )


def approx_frequent_values(
    df: DataFrame, column: str, share: float, tolerance: float | None = None
) -> DataFrame:
    """Return values occurring in at least ``share`` of the non-null rows, with ``approx_n``.

    Every such value is reported, none below ``share - tolerance`` is, and the count error is less
    than ``tolerance`` times the row count. ``tolerance`` defaults to ``share / 5``.
    """
    margin = (tolerance or share / 5) / 2
    cutoff = share - margin
    max_items_tracked = math.ceil(FREQUENT_ITEMS_ERROR / margin)
    max_results = math.ceil(1 / (cutoff - margin))

    values = filter_not_null(df, column).selectExpr(
        f"{quote_identifier(column)} AS _value"
    )
    partial_sketches = aggregate(
        _with_merge_group(values),
        ["_merge_group"],
        {
            "_n": "count(*)",
            "_sketch": f"approx_top_k_accumulate(_value, {max_items_tracked})",
        },
    )
    # The constant key is needed: without a key, Spark's combine fails on an empty partition.
    merged = aggregate(
        derive(partial_sketches, {"_merge_group": "0"}),
        ["_merge_group"],
        {
            "_n": "sum(_n)",
            "_sketch": f"approx_top_k_combine(_sketch, {max_items_tracked})",
        },
    )
    return (
        merged.selectExpr(
            "_n", f"inline(approx_top_k_estimate(_sketch, {max_results}))"
        )
        .where(f"count >= _n * {literal(cutoff)}")
        .selectExpr(f"item AS {quote_identifier(column)}", "count AS approx_n")
    )


def _with_merge_group(df: DataFrame) -> DataFrame:
    return derive(df, {"_merge_group": f"pmod(spark_partition_id(), {MERGE_GROUPS})"})


def _hash_column(column: str) -> Sql:
    """Hash a column so that a sketch accepts any type and counts null as a distinct value."""
    return f"xxhash64({quote_identifier(column)})"


def _distinct_sketch(hashes: Sql) -> Sql:
    return f"hll_sketch_agg({hashes}, {HLL_PRECISION})"


def _merged_estimate(sketch: Sql) -> Sql:
    return f"hll_sketch_estimate(hll_union_agg({sketch}))"
