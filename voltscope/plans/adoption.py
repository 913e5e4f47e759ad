"""Electric vehicle adoption by location, time period, model and vehicle type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltscope.operators import summaries
from voltscope.operators.projection import filter_not_null
from voltscope.operators.trends import cumulative_trend
from voltscope.plans import inputs
from voltscope.plans.shared_sql import BEV, CLEAN_ROWS, NAMED_ROWS, PHEV, union_all
from voltscope.registry import charts, reports
from voltscope.registry.cleaning import filter_clean_rows
from voltscope.registry.rules import YEAR

_MONTHS_OF_DATED = """(
    SELECT last_day(unnest(generate_series(
        date_trunc('month', min(registered_on)), max(registered_on), INTERVAL 1 MONTH
    ))) AS month_end
    FROM dated
)"""


def vehicles_per_model_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean rows per model year, sorted by year."""
    return summaries.count_by(
        filter_clean_rows(inputs.registrations(spark, data_dir)), YEAR
    )


VEHICLES_PER_MODEL_YEAR_SQL = (
    f"SELECT model_year, count(*) AS n FROM {CLEAN_ROWS} GROUP BY ALL"
)


def leading_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten cities by clean row count."""
    return summaries.top_k_by_count(
        filter_clean_rows(inputs.registrations(spark, data_dir)), "city"
    )


LEADING_CITIES_SQL = f"""
SELECT city, count(*) AS n FROM {CLEAN_ROWS} GROUP BY ALL ORDER BY n DESC, city NULLS FIRST LIMIT 10
"""


def city_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all cities by descending clean row count."""
    return reports.city_ranking(inputs.registrations(spark, data_dir))


CITY_RANKING_SQL = f"""
SELECT city, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, city NULLS FIRST) AS place
FROM {CLEAN_ROWS} GROUP BY city
"""


def adoption_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean rows per model year and for the top ten models, districts and cities."""
    return reports.adoption_report(inputs.registrations(spark, data_dir))


ADOPTION_REPORT_SQL = union_all(
    f"""SELECT '{dimension}' AS dimension,
        (row_number() OVER (ORDER BY {order_by}, {dimension} NULLS FIRST))::INT AS place,
        {dimension}::VARCHAR AS item, count(*) AS n
    FROM {CLEAN_ROWS} GROUP BY {dimension} QUALIFY {rank_filter}"""
    for dimension, order_by, rank_filter in (
        ("model_year", "model_year", "place > 0"),
        ("model", "count(*) DESC", "place <= 10"),
        ("legislative_district", "count(*) DESC", "place <= 10"),
        ("city", "count(*) DESC", "place <= 10"),
    )
)


def top_models_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most registered models per city, with their share within the city."""
    return reports.top_models_by_city(inputs.registrations(spark, data_dir))


TOP_MODELS_BY_CITY_SQL = f"""
SELECT city, (row_number() OVER (PARTITION BY city ORDER BY n DESC, model))::INT AS place,
    model, n, n / sum(n) OVER (PARTITION BY city) AS city_share
FROM (SELECT city, model, count(*) AS n FROM {NAMED_ROWS} GROUP BY ALL)
WHERE city IS NOT NULL AND model IS NOT NULL
QUALIFY place <= 10
"""


def types_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean rows by country and vehicle type."""
    return reports.types_by_country(inputs.registrations(spark, data_dir))


TYPES_BY_COUNTRY_SQL = f"""
SELECT string_split(vehicle_location, ',')[3] AS country, ev_type, count(*) AS n
FROM {CLEAN_ROWS} GROUP BY ALL
"""


def type_share_by_county_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the BEV share of BEV and PHEV registrations per county and model year."""
    return reports.type_share_by_county_year(inputs.registrations(spark, data_dir))


TYPE_SHARE_BY_COUNTY_YEAR_SQL = f"""
SELECT county, model_year,
    count(*) FILTER (ev_type = {BEV}) AS n_bev,
    count(*) FILTER (ev_type = {PHEV}) AS n_phev,
    count(*) - n_bev - n_phev AS n_other,
    n_bev / nullif(n_bev + n_phev, 0) AS bev_share
FROM registrations
WHERE county IS NOT NULL AND model_year IS NOT NULL
GROUP BY county, model_year
"""


def registration_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registrations per calendar month, with missing months zero-filled."""
    return charts.registration_trend(inputs.registrations(spark, data_dir))


REGISTRATION_TREND_SQL = f"""
WITH dated AS (SELECT registered_on FROM registrations WHERE registered_on IS NOT NULL)
SELECT month_end, count(registered_on) AS n
FROM {_MONTHS_OF_DATED} LEFT JOIN dated ON last_day(registered_on) = month_end
GROUP BY month_end
"""


def county_adoption_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly registration counts and running totals per county over a shared date range."""
    rows_with_county = filter_not_null(inputs.registrations(spark, data_dir), "county")
    return cumulative_trend(rows_with_county, "registered_on", by=["county"])


COUNTY_ADOPTION_CURVES_SQL = f"""
WITH dated AS (
    SELECT county, registered_on, last_day(registered_on) AS month_end
    FROM registrations WHERE registered_on IS NOT NULL AND county IS NOT NULL
),
calendar AS (
    SELECT county, unnest((SELECT list(month_end) FROM {_MONTHS_OF_DATED})) AS month_end
    FROM (SELECT DISTINCT county FROM dated)
)
SELECT *, (sum(n) OVER (PARTITION BY county ORDER BY month_end))::BIGINT AS running_total
FROM (
    SELECT county, month_end, count(registered_on) AS n
    FROM calendar LEFT JOIN dated USING (county, month_end) GROUP BY ALL
)
"""
