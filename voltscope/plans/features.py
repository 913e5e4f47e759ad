"""Feature engineering for the price models, based on the clean rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltscope.operators import features
from voltscope.operators.cleaning import cast_numeric
from voltscope.operators.frames import derive
from voltscope.plans import inputs
from voltscope.plans.shared_sql import CLEAN_ROWS, MODEL_ROWS
from voltscope.registry import pricing
from voltscope.registry.cleaning import filter_clean_rows
from voltscope.registry.rules import PRICE, RANGE, VEHICLE_ID, YEAR

_RANGE_AND_YEAR = f"""(
    SELECT *, electric_range::DOUBLE AS r, model_year::DOUBLE AS y FROM {CLEAN_ROWS}
)"""
_LOG_RANGE = "CASE WHEN r > -1 THEN ln(1 + r) END AS log_range"


def log_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-transform the electric range to reduce right skew."""
    return features.log_feature(
        _load_clean_rows(spark, data_dir, RANGE), RANGE, "log_range"
    )


LOG_RANGES_SQL = (
    f"SELECT vehicle_id, electric_range, {_LOG_RANGE} FROM {_RANGE_AND_YEAR}"
)


def year_range_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a year-range interaction term so the price per mile can vary by model year."""
    clean_df = _load_clean_rows(spark, data_dir, YEAR, RANGE)
    return features.interaction_feature(clean_df, YEAR, RANGE, "interaction")


YEAR_RANGE_INTERACTIONS_SQL = f"""
SELECT vehicle_id, model_year, electric_range, y * r AS interaction FROM {_RANGE_AND_YEAR}
"""


def registration_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the registration month to capture seasonality."""
    clean_df = _load_clean_rows(spark, data_dir, "registered_on")
    return features.month_feature(clean_df, "registered_on", "reg_month")


REGISTRATION_MONTHS_SQL = f"""
SELECT vehicle_id, registered_on, month(registered_on)::INT AS reg_month FROM {CLEAN_ROWS}
"""


def year_polynomials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the degree-2 polynomial expansion of model year, one column per term."""
    expanded_df = features.polynomial_features(
        _load_clean_rows(spark, data_dir, YEAR), [YEAR], output="terms"
    )
    return expanded_df.selectExpr(
        VEHICLE_ID, f"terms[0] AS {YEAR}", "terms[1] AS year_squared"
    )


YEAR_POLYNOMIALS_SQL = f"""
SELECT vehicle_id, y AS model_year, y * y AS year_squared FROM {_RANGE_AND_YEAR}
"""


def engineered_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price and all engineered features, exactly as the tree models compute them."""
    clean_df = cast_numeric(
        _load_clean_rows(spark, data_dir, RANGE, YEAR, "registered_on", PRICE), [YEAR]
    )
    features_df = derive(clean_df, pricing.LOG_FEATURES | pricing.ENGINEERED_FEATURES)
    return features_df.select(
        VEHICLE_ID, "log_range", *pricing.ENGINEERED_FEATURES, PRICE
    )


ENGINEERED_FEATURES_SQL = f"""
SELECT vehicle_id, {_LOG_RANGE}, y * r AS interaction, y AS model_year, y * y AS year_squared,
    month(registered_on)::INT AS reg_month, base_msrp
FROM {_RANGE_AND_YEAR}
"""


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble range and model year into a feature vector and its degree-2 expansion."""
    return (
        _load_clean_rows(spark, data_dir, RANGE, YEAR, PRICE)
        .transform(features.assemble_features, [RANGE, YEAR])
        .transform(features.polynomial_features, [RANGE, YEAR])
        .select(VEHICLE_ID, "features", "expanded", PRICE)
    )


FEATURE_VECTORS_SQL = f"""
SELECT vehicle_id, [r, y] AS features, [r, r * r, y, r * y, y * y] AS expanded, base_msrp
FROM {_RANGE_AND_YEAR}
"""


def model_row_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price models' input rows, labelled with their train/test split."""
    return pricing.split_price_data(inputs.registrations(spark, data_dir)).labelled()


MODEL_ROW_SPLIT_SQL = f"""
SELECT vehicle_id, electric_range, model_year, base_msrp, IF(is_test, 'test', 'train') AS split_name
FROM {MODEL_ROWS}
"""


def _load_clean_rows(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return filter_clean_rows(inputs.registrations(spark, data_dir)).select(
        VEHICLE_ID, *columns
    )
