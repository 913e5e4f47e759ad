"""DataFrame helpers shared by the other operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from voltscope.functions.sql import (
    Sql,
    alias_expressions,
    array,
    quote_identifier,
    quote_identifiers,
    literal,
    named_struct,
)


def get_fields(
    df: DataFrame, columns: Sequence[str] | None = None
) -> list[StructField]:
    """Return the schema fields for ``columns`` (default: all). Case-insensitive, like Spark."""
    if columns is None:
        return list(df.schema.fields)
    require_columns(df, columns)
    fields_by_name = {field.name.lower(): field for field in df.schema.fields}
    return [fields_by_name[name.lower()] for name in columns]


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``ValueError`` listing any required columns that are missing from ``df``."""
    existing = {name.lower() for name in df.columns}
    missing = [name for name in columns if name.lower() not in existing]
    if missing:
        raise ValueError(f"The table lacks these columns: {', '.join(missing)}")


def other_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return all column names except ``columns``, in schema order."""
    excluded = {name.lower() for name in columns}
    return [name for name in df.columns if name.lower() not in excluded]


def derive(df: DataFrame, columns: Mapping[str, Sql]) -> DataFrame:
    """Add or replace columns using SQL expressions. Replaced columns keep their position."""
    return df.withColumns({name: F.expr(value) for name, value in columns.items()})


def aggregate(
    df: DataFrame, by: Sequence[str], measures: Mapping[str, Sql]
) -> DataFrame:
    """Compute the named aggregates per group, returning exactly one row if ``by`` is empty."""
    return df.groupBy(*quote_identifiers(by)).agg(
        *map(F.expr, alias_expressions(measures))
    )


def aggregate_to_rows(
    df: DataFrame, rows: Iterable[Mapping[str, Sql]], by: Sequence[str] = ()
) -> DataFrame:
    """Compute aggregates in a single pass and explode them into multiple rows per group.

    Without ``by``, all output rows are returned even if ``df`` is empty.
    """
    aggregated_df = aggregate(
        df, by, {"_rows": array(named_struct(row) for row in rows)}
    )
    return aggregated_df.selectExpr(*quote_identifiers(by), "inline(_rows)")


def aggregate_by_each(
    df: DataFrame, dimensions: Sequence[str], measures: Mapping[str, Sql]
) -> DataFrame:
    """Aggregate by each dimension separately in a single pass, using grouping sets.

    ``dimension`` is the name of a row's grouping column and ``item`` is its value as a string. The
    dimension columns are retained with their original types, and are null for other dimensions.
    """
    columns = quote_identifiers(dimensions)
    cases = " ".join(
        f"WHEN grouping({quote_identifier(name)}) = 0 THEN {literal(name)}"
        for name in dimensions
    )
    grouped_df = df.groupingSets([[column] for column in columns], *columns).agg(
        *map(F.expr, alias_expressions({"dimension": f"CASE {cases} END", **measures}))
    )
    string_casts = ", ".join(f"CAST({column} AS STRING)" for column in columns)
    return derive(grouped_df, {"item": f"coalesce({string_casts})"})


def stack_columns(df: DataFrame, values: Mapping[str, Sql]) -> DataFrame:
    """Unpivot the named expressions into ``(column_name, value)`` rows, including nulls."""
    pairs = ", ".join(f"{literal(name)}, {value}" for name, value in values.items())
    return df.selectExpr(f"stack({len(values)}, {pairs}) AS (column_name, value)")
