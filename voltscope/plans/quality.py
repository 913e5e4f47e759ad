"""Registry and upload audits: missing values, duplicates, spelling variants and cleaning impact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltscope.operators import audits, duplicates, profiling
from voltscope.plans import inputs
from voltscope.plans.shared_sql import (
    CLEAN,
    CLEAN_ROWS,
    CSV_FIELD,
    NAMED_ROWS,
    HAS_RANGE_YEAR_AND_DISTRICT,
    missing,
    parse_number,
    union_all,
    unknown,
    upper,
)
from voltscope.registry import cleaning, quality, rules
from voltscope.registry.schema import REGISTRY_COLUMNS, UPLOAD_LAYOUT
from voltscope.sources.csv_uploads import audit_lines

_REPORTED_NAMES = ("make", "model", "ev_type", "county", "city")


def missing_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values in every column, at three stages of cleaning."""
    return quality.missing_by_stage(inputs.registrations(spark, data_dir))


MISSING_BY_STAGE_SQL = union_all(
    f"""SELECT '{stage}' AS stage, '{name}' AS column_name, count(*) AS n_rows,
        count(*) FILTER ({is_missing(name)}) AS n_missing
    FROM registrations WHERE {condition}"""
    for stage, condition, is_missing in (
        ("raw", "true", missing),
        ("ranged", HAS_RANGE_YEAR_AND_DISTRICT, unknown),
        ("clean", CLEAN, unknown),
    )
    for name in REGISTRY_COLUMNS
)


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per missing-value pattern to help choose between dropping and imputing."""
    registrations_df = inputs.registrations(spark, data_dir)
    return profiling.missing_patterns(registrations_df, rules.PLACEHOLDER_COLUMNS)


MISSING_PATTERNS_SQL = """
SELECT concat_ws(',', {0}) AS unknown_columns, list_count([{0}])::INT AS n_columns, count(*) AS n
FROM registrations GROUP BY ALL
""".format(
    ", ".join(
        f"CASE WHEN {unknown(name)} THEN '{name}' END" for name in REGISTRY_COLUMNS
    )
)


def duplicates_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicate rows before and after cleaning."""
    return quality.duplicates_by_stage(inputs.registrations(spark, data_dir))


DUPLICATES_BY_STAGE_SQL = union_all(
    f"""SELECT *, n_rows - n_distinct AS n_duplicates FROM (
        SELECT '{stage}' AS stage, (SELECT count(*) FROM {relation}) AS n_rows, count(*) AS n_distinct
        FROM (SELECT DISTINCT * FROM {relation})
    )""" for stage, relation in (("raw", "registrations"), ("clean", CLEAN_ROWS))
)


def conflicting_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles with multiple rows after deduplication and list the conflicting columns."""
    standardized_df = cleaning.standardize_names(inputs.registrations(spark, data_dir))
    return duplicates.find_conflicting_keys(standardized_df, rules.VEHICLE_ID)


_DIFFERING = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
    for name in REGISTRY_COLUMNS
)
CONFLICTING_VEHICLES_SQL = f"""
SELECT vehicle_id, sum(copies)::BIGINT AS n_rows, count(*) AS n_versions,
    concat_ws(',', {_DIFFERING}) AS differing_columns
FROM (SELECT *, count(*) AS copies FROM {NAMED_ROWS} GROUP BY ALL)
GROUP BY vehicle_id HAVING count(*) > 1
"""


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped by each cleaning rule."""
    return quality.compute_cleaning_funnel(inputs.registrations(spark, data_dir))


CLEANING_FUNNEL_SQL = f"""
WITH survivors (step_no, rule_name, n) AS (
    SELECT 0, '', count(*) FROM registrations
    UNION ALL SELECT 1, 'range', count(*) FROM registrations WHERE electric_range <> 0
    UNION ALL SELECT 2, 'year', count(model_year) FROM registrations WHERE electric_range <> 0
    UNION ALL SELECT 3, 'district', count(*) FROM registrations WHERE {HAS_RANGE_YEAR_AND_DISTRICT}
    UNION ALL SELECT 4, 'price', count(*) FROM {CLEAN_ROWS}
    UNION ALL SELECT 5, 'repeat', count(*) FROM (SELECT DISTINCT * FROM {CLEAN_ROWS})
)
SELECT step_no, rule_name, lag(n) OVER (ORDER BY step_no) AS n_in, n_in - n AS n_dropped, n AS n_out
FROM survivors QUALIFY n_in IS NOT NULL
"""


def cleaning_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure cleaning bias by model year and type, as adoption reports count only clean rows."""
    return quality.cleaning_bias(inputs.registrations(spark, data_dir))


CLEANING_BIAS_SQL = f"""
SELECT *, n_rows / sum(n_rows) OVER () AS share_of_all,
    n_clean / nullif(sum(n_clean) OVER (), 0) AS share_of_clean
FROM (
    SELECT model_year, ev_type, count(*) AS n_rows,
        count(*) FILTER (electric_range = 0) AS n_zero_range,
        count(*) FILTER (base_msrp = 0) AS n_zero_price,
        count(*) FILTER ({CLEAN}) AS n_clean
    FROM registrations GROUP BY ALL
)
"""


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants that split one name across several report groups."""
    return audits.spelling_variants(
        inputs.registrations(spark, data_dir), _REPORTED_NAMES
    )


_SPELLINGS = union_all(
    f"""SELECT '{name}' AS column_name, {name} AS spelling,
        trim({upper(name)}, ' ') AS standard_form, count(*) AS n
    FROM registrations WHERE {name} IS NOT NULL GROUP BY ALL"""
    for name in _REPORTED_NAMES
)
SPELLING_VARIANTS_SQL = f"""
SELECT *, row_number() OVER (form ORDER BY n DESC, spelling) = 1 AS is_commonest
FROM ({_SPELLINGS})
WINDOW form AS (PARTITION BY column_name, standard_form)
QUALIFY count(*) OVER form > 1
"""


def location_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit locations per county against the format the state and country reports expect."""
    return quality.location_audit(inputs.registrations(spark, data_dir))


LOCATION_AUDIT_SQL = """
SELECT county, count(*) AS n_rows,
    count(*) FILTER (pieces IS NULL) AS n_null,
    count(*) FILTER (len(pieces) < 3) AS n_too_few,
    count(*) FILTER (len(pieces) > 3) AS n_too_many,
    count(*) FILTER (len(pieces) = 3 AND pieces[1] = city) AS n_city_agrees,
    count(*) FILTER (len(pieces) = 3 AND pieces[1] IS DISTINCT FROM city) AS n_city_differs
FROM (SELECT *, string_split(vehicle_location, ',') AS pieces FROM registrations)
GROUP BY county
"""


def cast_failure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in the text upload's numeric columns that would fail to cast."""
    return audits.cast_failure_audit(
        inputs.text_upload(spark, data_dir), rules.NUMERIC_COLUMNS
    )


CAST_FAILURE_AUDIT_SQL = union_all(f"""WITH judged AS (
        SELECT {name} AS text,
            CASE WHEN text IS NULL THEN 'null' WHEN trim(text, ' ') = '' THEN 'blank'
                WHEN {parse_number("text")} IS NULL THEN 'malformed' ELSE 'number' END AS kind
        FROM registry_text
    )
    SELECT '{name}' AS column_name,
        count(*) FILTER (kind = 'null') AS n_null,
        count(*) FILTER (kind = 'blank') AS n_blank,
        count(*) FILTER (kind = 'number') AS n_number,
        count(*) FILTER (kind = 'malformed') AS n_malformed,
        (
            SELECT text FROM judged WHERE kind = 'malformed'
            GROUP BY text ORDER BY count(*) DESC, text LIMIT 1
        ) AS top_malformed
    FROM judged""" for name in rules.NUMERIC_COLUMNS)


def csv_upload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and rejected lines per uploaded CSV file, with rejection reasons."""
    return audit_lines(inputs.upload_lines(spark, data_dir), UPLOAD_LAYOUT)


CSV_UPLOAD_AUDIT_SQL = f"""
SELECT file_name, count(*) AS n_lines,
    count(*) FILTER (verdict = 'empty') AS n_empty,
    count(*) FILTER (verdict = 'header') AS n_header,
    count(*) FILTER (verdict = 'bad_quotes') AS n_bad_quotes,
    count(*) FILTER (verdict = 'bad_width') AS n_bad_width,
    count(*) FILTER (verdict = 'bad_id') AS n_bad_id,
    count(*) FILTER (verdict = 'accepted') AS n_accepted
FROM (
    SELECT file_name, CASE
        WHEN line_text = '' THEN 'empty'
        WHEN starts_with(line_text, 'Vehicle ID,') THEN 'header'
        WHEN NOT regexp_full_match(line_text, '{CSV_FIELD}(,{CSV_FIELD})*') THEN 'bad_quotes'
        WHEN NOT regexp_full_match(line_text, '{CSV_FIELD}(,{CSV_FIELD}){{14}}') THEN 'bad_width'
        WHEN try_cast(
            trim(regexp_extract(line_text, '^( *[+-]?[0-9]+ *|" *[+-]?[0-9]+ *"),', 1), '" ')
            AS BIGINT
        ) IS NULL THEN 'bad_id'
        ELSE 'accepted'
    END AS verdict
    FROM registry_lines
)
GROUP BY file_name
"""
