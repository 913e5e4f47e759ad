"""Low-cost approximate profiling for registries too large to count or rank exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltscope.operators import sketches
from voltscope.operators.frames import derive
from voltscope.plans import inputs
from voltscope.registry import cleaning, rules


def approx_column_variety(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every column."""
    return sketches.approx_distinct_counts(inputs.registrations(spark, data_dir))


def approx_vehicles_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vehicles per county and year, with subtotals and a grand total."""
    with_year = derive(
        inputs.registrations(spark, data_dir), {"reg_year": "year(registered_on)"}
    )
    cube = sketches.approx_distinct_cube(
        with_year, ["county", "reg_year"], rules.VEHICLE_ID
    )
    return cube.withColumnRenamed("approx_distinct", "approx_vehicles")


def approx_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quartiles per make, excluding unknown prices."""
    rows_with_price = inputs.registrations(spark, data_dir).where(rules.HAS_PRICE)
    return sketches.approx_quartiles(
        cleaning.standardize_names(rows_with_price), "make", rules.PRICE
    )


def approx_frequent_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the heavy hitters (at least 0.5% of rows) in the high-cardinality location column."""
    registrations = inputs.registrations(spark, data_dir)
    return sketches.approx_frequent_values(
        registrations, "vehicle_location", share=0.005
    )
