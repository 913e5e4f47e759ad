"""Row-level cleaning transformations. None of them requires a shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField

from voltscope.functions.missing import is_missing
from voltscope.functions.sql import Sql, all_of, as_double, quote_identifier, literal
from voltscope.functions.text import parse_number
from voltscope.operators.frames import derive, get_fields


def drop_missing(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any of the columns."""
    return df.where(
        all_of(f"NOT {is_missing(field)}" for field in get_fields(df, columns))
    )


def sentinel_to_null(
    df: DataFrame, columns: Sequence[str], sentinel: str | int | float = 0
) -> DataFrame:
    """Replace a missing-value sentinel with null, preserving the row and the column's type."""
    return derive(
        df,
        {
            name: f"nullif({quote_identifier(name)}, {literal(sentinel)})"
            for name in columns
        },
    )


def fill_constant(df: DataFrame, values: Mapping[str, str | int | float]) -> DataFrame:
    """Replace null and NaN with a constant per column."""
    return df.fillna({quote_identifier(name): value for name, value in values.items()})


def normalize_case(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert strings to uppercase using full Unicode case mapping, without trimming them."""
    return derive(df, {name: f"upper({quote_identifier(name)})" for name in columns})


def cast_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast columns to double. Strings that are not plain finite numbers become null."""
    return derive(
        df, {field.name: _to_double(field) for field in get_fields(df, columns)}
    )


def _to_double(field: StructField) -> Sql:
    convert = parse_number if isinstance(field.dataType, StringType) else as_double
    return convert(quote_identifier(field.name))
