"""Data quality reports on registry completeness, consistency and the impact of cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltscope.functions.missing import is_placeholder, is_unknown
from voltscope.functions.sql import all_of, literal
from voltscope.operators.audits import rule_funnel
from voltscope.operators.duplicates import (
    count_copies,
    duplicate_measures,
    fingerprint_rows,
)
from voltscope.operators.frames import aggregate, aggregate_to_rows, derive
from voltscope.registry import rules
from voltscope.registry.cleaning import standardize_names
from voltscope.runtime import materialize


def missing_by_stage(registrations: DataFrame) -> DataFrame:
    """Missing values per column in the raw rows, before the price rule, and in the clean rows.

    Placeholder zeros are values in the raw table and missing after it. The three stages are
    counted in one pass.
    """
    before_price_rule = all_of([rules.HAS_RANGE, rules.HAS_YEAR, rules.HAS_DISTRICT])
    stages = [
        ("raw", "true", ()),
        ("ranged", before_price_rule, rules.PLACEHOLDER_COLUMNS),
        ("clean", rules.IS_CLEAN, rules.PLACEHOLDER_COLUMNS),
    ]
    row_exprs = [
        {
            "stage": literal(stage),
            "column_name": literal(field.name),
            "n_rows": f"count_if(_in_{stage})",
            "n_missing": f"count_if(_in_{stage} AND {is_unknown(field, placeholder_columns)})",
        }
        for stage, _, placeholder_columns in stages
        for field in registrations.schema.fields
    ]
    flagged_df = derive(
        registrations, {f"_in_{stage}": condition for stage, condition, _ in stages}
    )
    return aggregate_to_rows(flagged_df, row_exprs)


def duplicates_by_stage(registrations: DataFrame) -> DataFrame:
    """Count duplicates before and after cleaning, since case normalization can create new ones.

    The table is scanned and hashed once, then clean rows are exploded into both stages.
    """
    stages_expr = f"IF({rules.IS_CLEAN}, array('raw', 'clean'), array('raw'))"
    hashed_df = fingerprint_rows(
        derive(registrations, {"stage": stages_expr}), ["stage", *rules.NAME_COLUMNS]
    )
    name_exprs = {
        name: f"IF(stage = 'clean', upper({name}), {name})"
        for name in rules.NAME_COLUMNS
    }
    exploded_df = derive(derive(hashed_df, {"stage": "explode(stage)"}), name_exprs)
    row_exprs = [
        {
            "stage": literal(stage),
            **duplicate_measures(among=f"stage = {literal(stage)}"),
        }
        for stage in ("raw", "clean")
    ]
    return aggregate_to_rows(count_copies(exploded_df, ["stage"]), row_exprs)


def compute_cleaning_funnel(registrations: DataFrame) -> DataFrame:
    """Count the rows dropped by each cleaning rule in order, and then by deduplication."""
    return rule_funnel(standardize_names(registrations), rules.CLEANING_RULES)


def cleaning_bias(registrations: DataFrame) -> DataFrame:
    """Compare the share of rows per model year and vehicle type before and after cleaning."""
    agg_exprs = {
        "n_rows": "count(*)",
        "n_zero_range": f"count_if({is_placeholder(rules.RANGE)})",
        "n_zero_price": f"count_if({is_placeholder(rules.PRICE)})",
        "n_clean": f"count_if({rules.IS_CLEAN})",
    }
    counts_df = materialize(
        aggregate(registrations, [rules.YEAR, "ev_type"], agg_exprs)
    )
    totals = counts_df.selectExpr(
        "struct(sum(n_rows) AS n_rows, sum(n_clean) AS n_clean)"
    ).scalar()
    return counts_df.withColumns(
        {
            "share_of_all": F.try_divide("n_rows", totals["n_rows"]),
            "share_of_clean": F.try_divide("n_clean", totals["n_clean"]),
        }
    )


def location_audit(registrations: DataFrame) -> DataFrame:
    """Count locations per county by format validity ("city,state,country") and ``city`` match."""
    expected_parts = len(rules.LOCATION_PART_COLUMNS)
    checks_df = derive(
        registrations,
        {
            "n_pieces": "array_size(split(vehicle_location, ','))",
            "same_city": "substring_index(vehicle_location, ',', 1) <=> city",
        },
    )
    agg_exprs = {
        "n_rows": "count(*)",
        "n_null": "count_if(n_pieces IS NULL)",
        "n_too_few": f"count_if(n_pieces < {expected_parts})",
        "n_too_many": f"count_if(n_pieces > {expected_parts})",
        "n_city_agrees": f"count_if(n_pieces = {expected_parts} AND same_city)",
        "n_city_differs": f"count_if(n_pieces = {expected_parts} AND NOT same_city)",
    }
    return aggregate(checks_df, ["county"], agg_exprs)
