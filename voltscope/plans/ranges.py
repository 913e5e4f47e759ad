"""Electric range by location, model year and make, and its correlation with price."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from voltscope.operators import correlation, summaries
from voltscope.plans import inputs
from voltscope.plans.shared_sql import (
    CLEAN,
    CLEAN_ROWS,
    PRICED_ROWS,
    HAS_RANGE_YEAR_AND_DISTRICT,
    union_all,
    unknown,
)
from voltscope.registry import cleaning, reports
from voltscope.registry.rules import DISTRICT, NUMERIC_COLUMNS, PRICE, RANGE, YEAR


def county_range_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all counties by mean range and flag the top five and bottom five."""
    return reports.county_range_ranking(inputs.registrations(spark, data_dir))


COUNTY_RANGE_RANKING_SQL = f"""
SELECT *, place <= 5 AS in_highest, place > count(*) OVER () - 5 AS in_lowest
FROM (
    SELECT county, count(*) AS n, sum(electric_range)::DOUBLE / count(*) AS avg_range,
        (row_number() OVER (ORDER BY avg_range DESC, county))::INT AS place
    FROM {CLEAN_ROWS} WHERE county IS NOT NULL GROUP BY county
)
"""


def extreme_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the top five and bottom five counties by mean range."""
    clean_df = cleaning.filter_clean_rows(inputs.registrations(spark, data_dir))
    return summaries.extremes_by_mean(clean_df, "county", RANGE, output="avg_range")


EXTREME_COUNTIES_SQL = union_all(
    f"""SELECT '{side}' AS side, county, n, avg_range
    FROM ({COUNTY_RANGE_RANKING_SQL}) WHERE in_{side}"""
    for side in ("highest", "lowest")
)


def range_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean range per state, defaulting a missing state to the home state."""
    return reports.range_by_state(inputs.registrations(spark, data_dir))


RANGE_BY_STATE_SQL = f"""
SELECT coalesce(string_split(vehicle_location, ',')[2], 'WA') AS state,
    count(*) AS n, avg(electric_range) AS avg_range
FROM {CLEAN_ROWS} GROUP BY ALL
"""


def range_by_year_and_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean range per model year and make."""
    return reports.range_by_year_and_make(inputs.registrations(spark, data_dir))


RANGE_BY_YEAR_AND_MAKE_SQL = f"""
SELECT model_year, make, count(*) AS n, avg(electric_range) AS avg_range
FROM {CLEAN_ROWS} GROUP BY ALL
"""


def _pearson(a: str, b: str) -> str:
    return (
        f"CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END"
    )


def _correlations(columns: Sequence[str], condition: str = "true") -> str:
    return union_all(
        f"""SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) AS n, {_pearson(a, b)} AS pearson_r
        FROM registrations
        WHERE {condition} AND isfinite({a}) AND isfinite({b})
            AND NOT ({unknown(a)} OR {unknown(b)})"""
        for a, b in product(columns, repeat=2)
    )


def range_price_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean range, mean price and range-price correlation per make and vehicle type."""
    return reports.range_price_by_segment(inputs.registrations(spark, data_dir))


RANGE_PRICE_BY_SEGMENT_SQL = f"""
SELECT make, ev_type, count(*) AS n, avg(electric_range) AS avg_range, avg(base_msrp) AS avg_price,
    {_pearson(RANGE, PRICE)} AS pearson_r
FROM {PRICED_ROWS} GROUP BY ALL
"""


def pairwise_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each pair of numeric columns over the rows where both values are known."""
    nullified_df = cleaning.nullify_placeholders(inputs.registrations(spark, data_dir))
    return correlation.corr_pairs(nullified_df, NUMERIC_COLUMNS)


PAIRWISE_CORRELATIONS_SQL = _correlations(NUMERIC_COLUMNS)


def clean_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of range, price and model year over the clean rows."""
    clean_df = cleaning.filter_clean_rows(inputs.registrations(spark, data_dir))
    return correlation.corr_matrix(clean_df, [RANGE, PRICE, YEAR])


CLEAN_CORRELATION_MATRIX_SQL = _correlations([RANGE, PRICE, YEAR], CLEAN)


def correlation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine four correlation matrices on range, price, model year and district in one table."""
    return reports.correlation_report(inputs.registrations(spark, data_dir))


CORRELATION_REPORT_SQL = union_all(
    f"SELECT '{section}' AS section, * FROM ({_correlations(columns, condition)})"
    for section, columns, condition in (
        ("range_price", [RANGE, PRICE], "electric_range <> 0"),
        ("year_district", [YEAR, DISTRICT], HAS_RANGE_YEAR_AND_DISTRICT),
        ("range_price_year", [RANGE, PRICE, YEAR], CLEAN),
        ("year_district_clean", [YEAR, DISTRICT], CLEAN),
    )
)
