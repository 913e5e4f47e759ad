"""DuckDB SQL fragments shared by the job queries."""

from __future__ import annotations

from collections.abc import Iterable

BEV = "'Battery Electric Vehicle (BEV)'"
PHEV = "'Plug-in Hybrid Electric Vehicle (PHEV)'"
SEGMENT = f"CASE ev_type WHEN {BEV} THEN 'BEV' WHEN {PHEV} THEN 'PHEV' END"

PRICED = "base_msrp <> 0 AND isfinite(base_msrp)"
HAS_RANGE_YEAR_AND_DISTRICT = "electric_range <> 0 AND model_year IS NOT NULL AND legislative_district IS NOT NULL"
CLEAN = f"{HAS_RANGE_YEAR_AND_DISTRICT} AND {PRICED}"
NUMBERS_AS_DOUBLES = """REPLACE (
    model_year::DOUBLE AS model_year,
    electric_range::DOUBLE AS electric_range,
    legislative_district::DOUBLE AS legislative_district
)"""


def union_all(statements: Iterable[str]) -> str:
    """Combine the statements with UNION ALL."""
    return "\nUNION ALL\n".join(f"({statement})" for statement in statements)


def upper(expr: str) -> str:
    """Build an uppercase expression that maps sharp s to SS, as full Unicode case mapping does."""
    return f"upper(replace({expr}, 'ß', 'SS'))"


def missing(column: str) -> str:
    """Build a predicate that matches nulls and, for the price column, NaN."""
    nan_clause = " OR isnan(base_msrp)" if column == "base_msrp" else ""
    return f"({column} IS NULL{nan_clause})"


def unknown(column: str) -> str:
    """Build a predicate that matches missing values and placeholder zeros."""
    zero_clause = (
        f" OR {column} = 0" if column in ("electric_range", "base_msrp") else ""
    )
    return f"({missing(column)}{zero_clause})"


def parse_number(expr: str) -> str:
    """Build an expression that parses a string as a finite double, or yields null."""
    return rf"""CASE
        WHEN regexp_full_match({expr}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(try_cast({expr} AS DOUBLE))
        THEN try_cast({expr} AS DOUBLE)
    END"""


NAMED_ROWS = f"""(
    SELECT * REPLACE ({upper("make")} AS make, {upper("model")} AS model) FROM registrations
)"""
CLEAN_ROWS = f"(SELECT * FROM {NAMED_ROWS} WHERE {CLEAN})"
PRICED_ROWS = f"(SELECT * FROM {NAMED_ROWS} WHERE electric_range <> 0 AND {PRICED})"

MODEL_ROWS = f"""(
    SELECT *,
        ('0x' || left(md5('42:' || vehicle_id), 8))::BIGINT AS draw,
        draw / 4294967296 >= 0.8 AS is_test
    FROM (SELECT DISTINCT * FROM {CLEAN_ROWS} WHERE electric_range > 0)
)"""

MESSAGES = "(SELECT DISTINCT ON (message_id) * FROM registry_feed)"
LATEST_MESSAGES = """(
    SELECT DISTINCT ON (vehicle_id) * FROM registry_feed ORDER BY changed_at DESC, message_id DESC
)"""

CSV_FIELD = """("([^"]|"")*"|[^",]*)"""


def linear_fit(key: str = "NULL", tolerance: float = 1e-12) -> str:
    """Build a subquery that regresses price on range and year for each ``fit_key``.

    The coefficients are fitted on the training rows using Cramer's rule.
    """
    return f"""(
        SELECT fit_key,
            CASE WHEN varied AND rr * yy - ry * ry >= {tolerance} * rr * yy
                THEN rr * yy - ry * ry END AS determinant,
            (rp * yy - yp * ry) / determinant AS range_coef,
            (yp * rr - rp * ry) / determinant AS year_coef,
            mean_p - range_coef * mean_r - year_coef * mean_y AS intercept
        FROM (
            SELECT fit_key, min(r) < max(r) AND min(y) < max(y) AS varied,
                avg(r) AS mean_r, avg(y) AS mean_y, avg(p) AS mean_p,
                var_pop(r) AS rr, var_pop(y) AS yy,
                covar_pop(r, y) AS ry, covar_pop(r, p) AS rp, covar_pop(y, p) AS yp
            FROM (
                SELECT {key} AS fit_key, electric_range AS r, model_year AS y, base_msrp AS p
                FROM {MODEL_ROWS} WHERE NOT is_test
            )
            GROUP BY fit_key
        )
    )"""


LINEAR_PREDICTION = f"""(
    SELECT intercept + range_coef * scored.electric_range + year_coef * scored.model_year
    FROM {linear_fit()}
)"""
