"""Registry extracts for downstream tools and charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltscope.operators import projection
from voltscope.plans import inputs
from voltscope.plans.shared_sql import SEGMENT
from voltscope.registry import cleaning
from voltscope.registry.rules import DISTRICT, PRICE, RANGE, VEHICLE_ID
from voltscope.registry.schema import TITLES, rename_to_titles


def ranges_and_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select vehicle ID, range and price, pruning all other columns from the scan."""
    return projection.select_columns(
        inputs.registrations(spark, data_dir), [VEHICLE_ID, RANGE, PRICE]
    )


RANGES_AND_PRICES_SQL = (
    "SELECT vehicle_id, electric_range, base_msrp FROM registrations"
)


def registry_without_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the district column, which is only populated for the home state."""
    return projection.drop_columns(inputs.registrations(spark, data_dir), [DISTRICT])


REGISTRY_WITHOUT_DISTRICT_SQL = (
    "SELECT * EXCLUDE (legislative_district) FROM registrations"
)


def titled_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the registry columns to the headers used in uploads and exports."""
    return rename_to_titles(inputs.registrations(spark, data_dir))


TITLED_REGISTRY_SQL = "SELECT {} FROM registrations".format(
    ", ".join(f'{name} AS "{title}"' for name, title in TITLES.items())
)


def rows_with_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registrations with a non-null county, for county-level reports."""
    return projection.filter_not_null(inputs.registrations(spark, data_dir), "county")


ROWS_WITH_COUNTY_SQL = "SELECT * FROM registrations WHERE county IS NOT NULL"


def battery_and_hybrid_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return range and price for vehicles with a known range and a canonical BEV or PHEV type."""
    known_range_df = cleaning.filter_known_range(inputs.registrations(spark, data_dir))
    vehicles_df = cleaning.nullify_placeholders(
        cleaning.filter_and_label_segments(known_range_df)
    )
    return vehicles_df.select(VEHICLE_ID, "segment", RANGE, PRICE)


BATTERY_AND_HYBRID_VEHICLES_SQL = f"""
SELECT vehicle_id, {SEGMENT} AS segment, electric_range, nullif(base_msrp, 0) AS base_msrp
FROM registrations
WHERE electric_range <> 0 AND segment IS NOT NULL
"""


def location_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each registration's location into city, state and country columns."""
    locations_df = inputs.registrations(spark, data_dir).select(
        VEHICLE_ID, "vehicle_location"
    )
    return cleaning.split_location(locations_df)


LOCATION_PIECES_SQL = """
SELECT vehicle_id, vehicle_location,
    string_split(vehicle_location, ',')[1] AS loc_city,
    string_split(vehicle_location, ',')[2] AS loc_state,
    string_split(vehicle_location, ',')[3] AS loc_country
FROM registrations
"""
