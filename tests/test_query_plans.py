"""Tests for column pruning, predicate pushdown and shuffle counts in job query plans."""

from __future__ import annotations

import re

import pytest

from voltscope.plans.index import JOBS

CLEANING_COLUMNS = {"model_year", "electric_range", "base_msrp", "legislative_district"}


@pytest.fixture
def plan_of(spark, small_data, configure, capsys):
    """Return a function that runs a job and returns its final physical plan."""
    configure("spark.sql.maxMetadataStringLength", "2000")

    def get_final_plan(name):
        result = JOBS[name](spark, small_data)
        result.collect()
        result.explain()
        return capsys.readouterr().out.split("\n+- == Initial Plan ==")[0]

    return get_final_plan


def get_scanned_columns(plan):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("range_by_year_and_make", CLEANING_COLUMNS | {"make"}),
        ("extreme_counties", CLEANING_COLUMNS | {"county"}),
        ("fleet_variety", CLEANING_COLUMNS | {"model"}),
        ("correlation_report", CLEANING_COLUMNS),
        ("top_models_by_city", {"city", "model"}),
        ("range_histogram", {"electric_range"}),
        ("registry_size", set()),
    ],
)
def test_single_scan_reads_only_required_columns(plan_of, name, columns):
    assert get_scanned_columns(plan_of(name)) == [columns]


def test_cleaning_filters_are_pushed_down(plan_of):
    (filters,) = re.findall(
        r"PushedFilters: \[(.*?)\]", plan_of("range_by_year_and_make")
    )

    assert (
        "Not(EqualTo(electric_range,0))" in filters
        and "Not(EqualTo(base_msrp,0.0))" in filters
    )
    assert all(f"IsNotNull({name})" in filters for name in CLEANING_COLUMNS)


@pytest.mark.parametrize(
    ("name", "n_shuffles"),
    [
        ("standardized_registry", 0),
        ("clean_text_upload", 0),
        ("feature_vectors", 0),
        ("range_outliers", 0),
        ("first_registrations", 0),
        ("missing_by_stage", 1),
        ("leading_cities", 1),
        ("model_row_split", 1),
    ],
)
def test_number_of_shuffles(plan_of, name, n_shuffles):
    assert len(re.findall(r"- Exchange ", plan_of(name))) == n_shuffles


def test_model_rows_shuffle_on_fingerprint_instead_of_text_columns(plan_of):
    (shuffle,) = re.findall(r"- Exchange .*", plan_of("model_row_split"))

    assert "_fingerprint" in shuffle and "electric_utility" not in shuffle
