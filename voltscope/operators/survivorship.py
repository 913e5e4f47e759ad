"""Survivorship rules for merging conflicting rows into one record per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from voltscope.functions.sql import (
    Sql,
    alias_expressions,
    array,
    quote_identifier,
    quote_identifiers,
)
from voltscope.operators.frames import aggregate
from voltscope.operators.joins import is_hot_key
from voltscope.runtime import compute_task_count

# Tasks sort rows uncompressed, at roughly 20 times their on-disk size.
ROWS_PER_TASK = 250_000


def nulls_last(values: Sequence[Sql]) -> Sql:
    """Build a struct sort key that orders by each of ``values`` in turn, with nulls last."""
    return f"struct({', '.join(f'({value}) IS NULL, {value}' for value in values)})"


def consolidate(
    df: DataFrame, key: str, precedence: Sql, column_groups: Sequence[Sequence[str]]
) -> DataFrame:
    """Merge rows into one record per key, with the source row count as ``n_rows``.

    Each column group is taken from the first row with any non-null value in that group. Rows are
    ordered by ``precedence``, then by their values in schema order. Among rows that populate the
    same groups only the first can contribute, so hot keys are pre-aggregated to a few rows before
    the shuffle. All other rows are sorted only after it, in tasks of about ``ROWS_PER_TASK`` rows.
    """
    columns = [
        name for name in df.columns if any(name in group for group in column_groups)
    ]
    non_null_flags = array(
        " OR ".join(f"{c} IS NOT NULL" for c in quote_identifiers(group))
        for group in column_groups
    )
    sort_key = nulls_last([precedence, *quote_identifiers(columns)])
    rows = df.selectExpr(
        quote_identifier(key),
        f"{non_null_flags} AS _has",
        f"{sort_key} AS _row",
        "1L AS n_rows",
    )
    is_hot = is_hot_key(df, key)
    pre_aggregated = rows.where(f"NOT ({is_hot})").union(
        _first_row_per_group(rows.where(is_hot), key)
    )
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    repartitioned = pre_aggregated.repartition(
        max(n_cores, compute_task_count(df.count(), ROWS_PER_TASK)),
        quote_identifier(key),
    )
    candidates = aggregate(
        _first_row_per_group(repartitioned, key),
        [key],
        {
            "_rows": "sort_array(collect_list(struct(_row, _has)))",
            "n_rows": "sum(n_rows)",
        },
    )
    surviving_values = {
        name: f"get(filter(_rows, r -> r._has[{index}]), 0)._row.{quote_identifier(name)}"
        for name in columns
        for index, group in enumerate(column_groups)
        if name in group
    }
    return candidates.selectExpr(
        quote_identifier(key), *alias_expressions(surviving_values), "n_rows"
    )


def _first_row_per_group(rows: DataFrame, key: str) -> DataFrame:
    return aggregate(
        rows, [key, "_has"], {"_row": "min(_row)", "n_rows": "sum(n_rows)"}
    )
