"""Jobs for the individual registry cleaning steps and the full cleaning pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltscope.operators.cleaning import cast_numeric, drop_missing, fill_constant
from voltscope.operators.duplicates import drop_duplicates
from voltscope.operators.imputation import impute_mode, impute_mode_by_group
from voltscope.operators.projection import drop_columns
from voltscope.plans import inputs
from voltscope.plans.shared_sql import (
    CLEAN,
    CLEAN_ROWS,
    NAMED_ROWS,
    NUMBERS_AS_DOUBLES,
    missing,
    parse_number,
    upper,
)
from voltscope.registry import cleaning, rules
from voltscope.registry.rules import (
    DISTRICT,
    NUMERIC_COLUMNS,
    PRICE,
    RANGE,
    VEHICLE_ID,
    YEAR,
)
from voltscope.runtime import get_work_folder
from voltscope.sources.stored import StoredTable

_ZEROS_AS_NULL = "REPLACE (nullif(electric_range, 0) AS electric_range, nullif(base_msrp, 0) AS base_msrp)"
_PARSED_NUMBERS = ", ".join(
    f"{parse_number(name)} AS {name}" for name in NUMERIC_COLUMNS
)


def registry_without_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all registrations, replacing placeholder zeros in range and price with null."""
    return cleaning.nullify_placeholders(inputs.registrations(spark, data_dir))


REGISTRY_WITHOUT_PLACEHOLDERS_SQL = f"SELECT * {_ZEROS_AS_NULL} FROM registrations"


def registry_with_standard_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all registrations with make and model uppercased, so case variants group together."""
    return cleaning.standardize_names(inputs.registrations(spark, data_dir))


REGISTRY_WITH_STANDARD_NAMES_SQL = f"SELECT * FROM {NAMED_ROWS}"


def standardized_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all registrations with placeholder zeros set to null and make and model uppercased."""
    return cleaning.standardize(inputs.registrations(spark, data_dir))


STANDARDIZED_REGISTRY_SQL = f"SELECT * {_ZEROS_AS_NULL} FROM {NAMED_ROWS}"


def complete_measure_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop registrations whose range, price or model year is null or NaN."""
    return drop_missing(inputs.registrations(spark, data_dir), [RANGE, PRICE, YEAR])


COMPLETE_MEASURE_ROWS_SQL = f"""
SELECT * FROM registrations
WHERE NOT ({missing("electric_range")} OR {missing("base_msrp")} OR {missing("model_year")})
"""


def complete_place_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep registrations with a complete address and a utility, and drop the district column."""
    complete_rows = drop_missing(
        inputs.registrations(spark, data_dir), rules.PLACE_COLUMNS
    )
    return drop_columns(complete_rows, [DISTRICT])


COMPLETE_PLACE_ROWS_SQL = """
SELECT * EXCLUDE (legislative_district) FROM registrations
WHERE county IS NOT NULL AND city IS NOT NULL AND postal_code IS NOT NULL
    AND vehicle_location IS NOT NULL AND electric_utility IS NOT NULL AND census_tract IS NOT NULL
"""


def vehicle_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each registration's state from its location, defaulting to the home state."""
    parsed_locations = cleaning.split_location(inputs.registrations(spark, data_dir))
    states = parsed_locations.selectExpr(
        VEHICLE_ID, "vehicle_location", "loc_state AS state"
    )
    return fill_constant(states, {"state": rules.HOME_STATE})


VEHICLE_STATES_SQL = """
SELECT vehicle_id, vehicle_location, coalesce(string_split(vehicle_location, ',')[2], 'WA') AS state
FROM registrations
"""


def makes_filled_with_commonest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop registrations with a missing range, then impute missing makes with the mode."""
    return impute_mode(
        drop_missing(inputs.registrations(spark, data_dir), [RANGE]), "make"
    )


MAKES_FILLED_WITH_COMMONEST_SQL = """
WITH kept AS (SELECT * FROM registrations WHERE electric_range IS NOT NULL),
commonest AS (
    SELECT make FROM kept WHERE make IS NOT NULL GROUP BY make ORDER BY count(*) DESC, make LIMIT 1
)
SELECT * REPLACE (coalesce(make, (SELECT make FROM commonest)) AS make) FROM kept
"""


def makes_filled_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing makes with the mode for the same model, falling back to the overall mode."""
    standardized = cleaning.standardize_names(inputs.registrations(spark, data_dir))
    vehicles = standardized.select(VEHICLE_ID, "model", "make")
    return impute_mode_by_group(vehicles, "make", group="model", source="make_source")


MAKES_FILLED_BY_MODEL_SQL = f"""
WITH given AS (SELECT model, make FROM {NAMED_ROWS} WHERE make IS NOT NULL),
by_model AS (
    SELECT model, first(make ORDER BY n DESC, make) AS of_model
    FROM (SELECT model, make, count(*) AS n FROM given GROUP BY ALL) GROUP BY model
),
overall AS (SELECT make FROM given GROUP BY make ORDER BY count(*) DESC, make LIMIT 1)
SELECT vehicle_id, named.model, coalesce(named.make, of_model, (FROM overall)) AS make,
    CASE WHEN named.make IS NOT NULL THEN 'given' WHEN of_model IS NOT NULL THEN 'model'
        WHEN EXISTS (FROM overall) THEN 'overall' ELSE 'none' END AS make_source
FROM {NAMED_ROWS} AS named LEFT JOIN by_model USING (model)
"""


def clean_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean registry used by reports and models, overwriting any previous output."""
    table = StoredTable(spark, get_work_folder(spark, "clean-registry", data_dir))
    return table.replace(cleaning.clean_registry(inputs.registrations(spark, data_dir)))


CLEAN_REGISTRY_SQL = f"SELECT * {NUMBERS_AS_DOUBLES} FROM {CLEAN_ROWS}"


def distinct_clean_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the clean registry so that duplicate rows do not bias model training."""
    return drop_duplicates(
        cleaning.clean_registry(inputs.registrations(spark, data_dir))
    )


DISTINCT_CLEAN_REGISTRY_SQL = (
    f"SELECT DISTINCT * {NUMBERS_AS_DOUBLES} FROM {CLEAN_ROWS}"
)


def text_upload_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the text upload's numeric columns to double. Malformed values become null."""
    raw_values = inputs.text_upload(spark, data_dir).select("row_id", *NUMERIC_COLUMNS)
    return cast_numeric(raw_values, NUMERIC_COLUMNS)


TEXT_UPLOAD_NUMBERS_SQL = f"SELECT row_id, {_PARSED_NUMBERS} FROM registry_text"


def clean_text_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the text upload's numeric columns and keep the rows that pass the cleaning rules."""
    clean_rows = cleaning.clean_text_registry(inputs.text_upload(spark, data_dir))
    return clean_rows.select(
        "row_id", "county", "city", "make", "model", "ev_type", *NUMERIC_COLUMNS
    )


CLEAN_TEXT_UPLOAD_SQL = f"""
SELECT * FROM (
    SELECT row_id, county, city, {upper("make")} AS make, {upper("model")} AS model, ev_type,
        {_PARSED_NUMBERS}
    FROM registry_text
)
WHERE {CLEAN}
"""
