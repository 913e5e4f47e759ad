"""Registry cleaning steps. Each accepts raw rows and is idempotent."""

from __future__ import annotations

from pyspark.sql import DataFrame

from voltscope.operators.cleaning import cast_numeric, normalize_case, sentinel_to_null
from voltscope.operators.projection import label_segments, split_fields
from voltscope.registry import rules


def nullify_placeholders(registrations: DataFrame) -> DataFrame:
    """Replace placeholder zeros in range and price with null."""
    return sentinel_to_null(registrations, rules.PLACEHOLDER_COLUMNS)


def standardize_names(registrations: DataFrame) -> DataFrame:
    """Convert make and model to uppercase."""
    return normalize_case(registrations, rules.NAME_COLUMNS)


def standardize(registrations: DataFrame) -> DataFrame:
    """Replace placeholders with null and standardize names, without dropping rows."""
    return standardize_names(nullify_placeholders(registrations))


def filter_known_range(registrations: DataFrame) -> DataFrame:
    """Filter to rows with a known range and standardize names."""
    return standardize_names(registrations.where(rules.HAS_RANGE))


def filter_known_range_and_price(registrations: DataFrame) -> DataFrame:
    """Filter to rows with a known range and price, and standardize names."""
    return filter_known_range(registrations.where(rules.HAS_PRICE))


def filter_clean_rows(registrations: DataFrame) -> DataFrame:
    """Filter to rows that pass all cleaning rules and standardize names, preserving data types."""
    return standardize_names(registrations.where(rules.IS_CLEAN))


def clean_registry(registrations: DataFrame) -> DataFrame:
    """Return clean rows in the published schema, with the four numeric columns cast to double."""
    return cast_numeric(filter_clean_rows(registrations), rules.NUMERIC_COLUMNS)


def clean_text_registry(upload_df: DataFrame) -> DataFrame:
    """Like ``clean_registry``, but parse numeric strings first; malformed values become null."""
    return filter_clean_rows(cast_numeric(upload_df, rules.NUMERIC_COLUMNS))


def split_location(registrations: DataFrame) -> DataFrame:
    """Add ``loc_city``, ``loc_state`` and ``loc_country``, leaving ``city`` unchanged."""
    return split_fields(registrations, "vehicle_location", rules.LOCATION_PART_COLUMNS)


def filter_and_label_segments(registrations: DataFrame) -> DataFrame:
    """Filter to rows with a canonical ``ev_type`` and add ``segment`` ('BEV' or 'PHEV')."""
    return label_segments(registrations, "ev_type", rules.SEGMENTS)
