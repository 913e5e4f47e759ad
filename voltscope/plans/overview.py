"""Exploratory analysis and profiling of the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltscope.operators import profiling
from voltscope.operators.ordering import descending, number_rows
from voltscope.plans import inputs
from voltscope.plans.shared_sql import CLEAN_ROWS, missing, union_all
from voltscope.registry import reports
from voltscope.registry.rules import RANGE, VEHICLE_ID, YEAR
from voltscope.registry.schema import REGISTRY_SCHEMA


def registry_from_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full registry from the catalog by name."""
    return inputs.catalog_registrations(spark, data_dir)


REGISTRY_FROM_CATALOG_SQL = "SELECT * FROM registrations"


def registry_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the registrations, including duplicates."""
    return profiling.row_count(inputs.registrations(spark, data_dir))


REGISTRY_SIZE_SQL = "SELECT count(*) AS n_rows FROM registrations"


def registry_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the catalog table: data type, row count and missing-value count."""
    return profiling.table_profile(inputs.catalog_registrations(spark, data_dir))


REGISTRY_PROFILE_SQL = union_all(
    f"""SELECT '{field.name}' AS column_name, {ordinal} AS ordinal,
        '{field.dataType.simpleString()}' AS data_type, true AS is_nullable,
        count(*) AS n_rows, count(*) FILTER ({missing(field.name)}) AS n_missing
    FROM registrations""" for ordinal, field in enumerate(REGISTRY_SCHEMA, start=1)
)


def first_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic five-row preview, independent of the storage layout."""
    return profiling.preview(inputs.registrations(spark, data_dir))


FIRST_REGISTRATIONS_SQL = "SELECT * FROM registrations ORDER BY ALL NULLS FIRST LIMIT 5"


def numbered_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers ordered by model year, range (descending) and vehicle ID."""
    df = inputs.registrations(spark, data_dir).select(YEAR, RANGE, VEHICLE_ID)
    return number_rows(df, [YEAR, descending(RANGE), VEHICLE_ID]).select(
        "place", *df.columns
    )


NUMBERED_REGISTRY_SQL = """
SELECT
    row_number() OVER (
        ORDER BY model_year NULLS FIRST, electric_range DESC NULLS LAST, vehicle_id
    ) AS place,
    model_year, electric_range, vehicle_id
FROM registrations
"""


def range_and_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for range and price, excluding placeholder zeros."""
    return reports.range_and_price_summary(inputs.registrations(spark, data_dir))


RANGE_AND_PRICE_SUMMARY_SQL = union_all(
    f"""SELECT '{name}' AS column_name, count(*) AS n, avg(x) AS mean_value,
        stddev_samp(x) AS std_dev, min(x) AS min_value, max(x) AS max_value
    FROM (SELECT {name}::DOUBLE AS x FROM registrations) WHERE x <> 0 AND isfinite(x)"""
    for name in ("electric_range", "base_msrp")
)


def vehicle_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct vehicle type values to identify those that need standardising."""
    return profiling.distinct_values(inputs.registrations(spark, data_dir), ["ev_type"])


VEHICLE_TYPES_SQL = "SELECT DISTINCT ev_type FROM registrations"


def fleet_variety(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts of model year, model and district over the clean rows."""
    return reports.fleet_variety(inputs.registrations(spark, data_dir))


FLEET_VARIETY_SQL = union_all(
    f"""SELECT '{name}' AS column_name, count(*) AS n_distinct
    FROM (SELECT DISTINCT {name} FROM {CLEAN_ROWS})"""
    for name in ("model_year", "model", "legislative_district")
)


def commonest_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mode of each string column as a candidate for imputing missing values."""
    registrations_df = inputs.registrations(spark, data_dir)
    string_columns = [
        name for name, data_type in registrations_df.dtypes if data_type == "string"
    ]
    return profiling.most_frequent(registrations_df, string_columns)


COMMONEST_TEXTS_SQL = union_all(
    f"""SELECT '{field.name}' AS column_name, first(value ORDER BY n DESC, value) AS top_value,
        coalesce(max(n), 0) AS n
    FROM (SELECT {field.name} AS value, count(*) AS n FROM registrations GROUP BY ALL)
    WHERE value IS NOT NULL"""
    for field in REGISTRY_SCHEMA
    if field.dataType.simpleString() == "string"
)
