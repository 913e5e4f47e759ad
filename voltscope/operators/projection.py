"""Column selection, renaming and splitting, and row filters. None of these triggers a shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltscope.functions.missing import is_finite
from voltscope.functions.sql import quote_identifier, quote_identifiers, literal
from voltscope.functions.text import split_part
from voltscope.operators.frames import derive, require_columns


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the named columns in the given order."""
    return df.select(*quote_identifiers(columns))


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop the named columns. Unlike ``DataFrame.drop``, an unknown column raises an error."""
    require_columns(df, columns)
    return df.drop(*columns)


def rename_columns(df: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, so two may swap names. An unknown column raises an error."""
    require_columns(df, new_names)
    rename_map = {old.lower(): new for old, new in new_names.items()}
    return df.toDF(*(rename_map.get(name.lower(), name) for name in df.columns))


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows in which none of the columns is null. NaN is kept."""
    for column in columns:
        df = df.where(f"{quote_identifier(column)} IS NOT NULL")
    return df


def filter_valid_measurements(df: DataFrame, key: str, value: str) -> DataFrame:
    """Keep rows with a non-null key and a finite value, as required for grouped statistics."""
    return filter_not_null(df, key).where(is_finite(quote_identifier(value)))


def filter_equals(df: DataFrame, column: str, *values: Any) -> DataFrame:
    """Keep rows where ``column`` exactly matches one of ``values``. Null never matches."""
    return df.where(F.col(quote_identifier(column)).isin(*values))


def label_segments(
    df: DataFrame, column: str, segments: Mapping[str, str], output: str = "segment"
) -> DataFrame:
    """Filter to the given segments and label each row with its segment name.

    ``segments`` maps each segment name to the exact value to match in ``column``.
    """
    cases = " ".join(
        f"WHEN {literal(value)} THEN {literal(name)}"
        for name, value in segments.items()
    )
    segment_rows = filter_equals(df, column, *segments.values())
    return derive(
        segment_rows, {output: f"CASE {quote_identifier(column)} {cases} END"}
    )


def split_fields(
    df: DataFrame, column: str, names: Sequence[str], separator: str = ","
) -> DataFrame:
    """Split a delimited string column into new columns called ``names``, without trimming.

    Missing fields are null, and extra fields are ignored.
    """
    quoted_column = quote_identifier(column)
    return derive(
        df,
        {
            name: split_part(quoted_column, index, separator)
            for index, name in enumerate(names)
        },
    )
