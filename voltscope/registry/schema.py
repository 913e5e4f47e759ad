"""Schemas for the registry and its change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from voltscope.operators.projection import rename_columns
from voltscope.sources.csv_uploads import CsvLayout

# (column name, data type, header title used in uploads and exports)
_COLUMNS = (
    ("vehicle_id", LongType(), "Vehicle ID"),
    ("registered_on", DateType(), "Registered On"),
    ("county", StringType(), "County"),
    ("city", StringType(), "City"),
    ("postal_code", StringType(), "Postal Code"),
    ("model_year", IntegerType(), "Model Year"),
    ("make", StringType(), "Make"),
    ("model", StringType(), "Model"),
    ("ev_type", StringType(), "Electric Vehicle Type"),
    ("electric_range", IntegerType(), "Electric Range"),
    ("base_msrp", DoubleType(), "Base MSRP"),
    ("legislative_district", IntegerType(), "Legislative District"),
    ("vehicle_location", StringType(), "Vehicle Location"),
    ("electric_utility", StringType(), "Electric Utility"),
    ("census_tract", LongType(), "2020 Census Tract"),
)

REGISTRY_SCHEMA = StructType(
    [StructField(name, data_type) for name, data_type, _ in _COLUMNS]
)
REGISTRY_COLUMNS = tuple(REGISTRY_SCHEMA.names)
TITLES = {name: title for name, _, title in _COLUMNS}
UPLOAD_LAYOUT = CsvLayout(REGISTRY_SCHEMA, TITLES)

FEED_SCHEMA = StructType(
    [
        StructField("message_id", LongType()),
        StructField("change_kind", StringType()),
        StructField("changed_at", TimestampNTZType()),
        StructField("sent_at", TimestampNTZType()),
        *REGISTRY_SCHEMA.fields,
    ]
)


def rename_to_titles(registrations: DataFrame) -> DataFrame:
    """Give registry columns their titles, such as 'Electric Range', for an export."""
    rename_map = {
        name: title for name, title in TITLES.items() if name in registrations.columns
    }
    return rename_columns(registrations, rename_map)


def rename_from_titles(df: DataFrame) -> DataFrame:
    """Rename header titles to registry names (case-insensitive); other columns are unchanged."""
    names_by_title = {title.lower(): name for name, title in TITLES.items()}
    rename_map = {
        title: names_by_title[title.lower()]
        for title in df.columns
        if title.lower() in names_by_title
    }
    return rename_columns(df, rename_map)
