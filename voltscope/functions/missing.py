"""Expressions for handling missing values: null, NaN and placeholder zeros."""

from __future__ import annotations

import math
from collections.abc import Collection

from pyspark.sql.types import DoubleType, FloatType, StructField

from voltscope.functions.sql import (
    Sql,
    as_double,
    quote_identifier,
    literal,
    null_unless,
)


def is_missing(field: StructField) -> Sql:
    """Check for null, or NaN in a floating-point column. The string 'NaN' is not missing."""
    column = quote_identifier(field.name)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return f"({column} IS NULL OR isnan({column}))"
    return f"({column} IS NULL)"


def nan_to_null(field: StructField) -> Sql:
    """Replace NaN with null in the column."""
    return null_unless(f"NOT {is_missing(field)}", quote_identifier(field.name))


def is_placeholder(column: str) -> Sql:
    """Check for a zero used as a placeholder for an unknown value. The check is null-safe."""
    return f"({quote_identifier(column)} <=> 0)"


def is_unknown(field: StructField, placeholder_columns: Collection[str]) -> Sql:
    """Check for a missing value, or for zero if the column is in ``placeholder_columns``."""
    if field.name in placeholder_columns:
        return f"({is_missing(field)} OR {is_placeholder(field.name)})"
    return is_missing(field)


def is_finite(value: Sql) -> Sql:
    """Check that the value is neither NaN nor infinite.

    Spark orders NaN above infinity, so two comparisons suffice, and both push down to Parquet.
    """
    return f"({value} > {literal(-math.inf)} AND {value} < {literal(math.inf)})"


def finite_or_null(value: Sql) -> Sql:
    """Cast the value to double, replacing NaN and infinities with null."""
    return null_unless(is_finite(value), as_double(value))
