"""Test reports on a small synthetic dataset against hand-computed results."""

from __future__ import annotations

import math
from datetime import date

import pytest

from tests import made_up
from tests.comparison import assert_rows_equal
from tests.made_up import make_feed_message, registration
from voltscope.plans.index import JOBS
from voltscope.registry.rules import SEGMENTS

BEV, PHEV = SEGMENTS["BEV"], SEGMENTS["PHEV"]
ELM = {"county": "Elm", "city": "Oak", "model_year": 2021}
# The first four rows pass cleaning, and the first two differ only in the case of the make.
REGISTRATIONS = [
    registration(1),
    registration(1, make="Acme"),
    registration(
        2, electric_range=400, base_msrp=6e4, model="arc", vehicle_location=None
    ),
    registration(3, **ELM, electric_range=40, ev_type=PHEV, legislative_district=10),
    registration(4, **ELM, base_msrp=0.0, vehicle_location="POINT (1 2)"),
    *[
        registration(
            5, **ELM, electric_range=0, ev_type=None, vehicle_location="a,b,c,d"
        )
    ]
    * 2,
    registration(6, county=None, base_msrp=math.nan, legislative_district=None),
]
FEED = [
    *[make_feed_message(1, "new", 1, make="acme")] * 2,
    make_feed_message(2, "new", 2, city="Oak", electric_range=0),
    make_feed_message(3, "new", 3, city="Oak", base_msrp=math.nan),
    make_feed_message(4, "new", 4, day=31, city=None),
    make_feed_message(5, "new", 5, day=31, base_msrp=None),
    make_feed_message(6, "update", 1, day=31, electric_range=150),
    make_feed_message(7, "remove", 2, day=40),
]
JANUARY = date(2025, 1, 31)
FEBRUARY = date(2025, 2, 28)


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    tables = {"registrations": REGISTRATIONS, "registry_feed": FEED}
    data_dir = made_up.write_tables(tmp_path_factory.mktemp("worked"), tables)
    return lambda job_name: JOBS[job_name](spark, data_dir)


def test_adoption_report(run):
    assert_rows_equal(
        run("adoption_report"),
        [
            ("model_year", 1, "2020", 3),
            ("model_year", 2, "2021", 1),
            ("model", 1, "ZIP", 3),
            ("model", 2, "ARC", 1),
            ("legislative_district", 1, "7", 3),
            ("legislative_district", 2, "10", 1),
            ("city", 1, "Alder", 3),
            ("city", 2, "Oak", 1),
        ],
    )


def test_county_range_ranking(run):
    expected = [("Birch", 3, 200.0, 1, True, True), ("Elm", 1, 40.0, 2, True, True)]

    assert_rows_equal(run("county_range_ranking"), expected)


def test_cleaning_bias(run):
    assert_rows_equal(
        run("cleaning_bias"),
        [
            (2020, BEV, 4, 0, 0, 3, 0.5, 0.75),
            (2021, PHEV, 1, 0, 0, 1, 0.125, 0.25),
            (2021, BEV, 1, 0, 1, 0, 0.125, 0.0),
            (2021, None, 2, 2, 0, 0, 0.25, 0.0),
        ],
    )


def test_location_audit(run):
    expected = [
        ("Birch", 3, 1, 0, 0, 2, 0),
        ("Elm", 4, 0, 1, 2, 0, 1),
        (None, 1, 0, 0, 0, 1, 0),
    ]

    assert_rows_equal(run("location_audit"), expected)


def test_type_share_by_county_year(run):
    expected = [("Birch", 2020, 3, 0, 0, 1.0), ("Elm", 2021, 1, 1, 2, 0.5)]

    assert_rows_equal(run("type_share_by_county_year"), expected)


def test_range_and_price_by_segment(run):
    expected = [("ACME", BEV, 3, 200.0, 4e4, 1.0), ("ACME", PHEV, 1, 40.0, 3e4, None)]

    assert_rows_equal(run("range_price_by_segment"), expected)


def test_counts_missing_values_by_stage(run):
    counts_df = run("missing_by_stage")

    raw_columns = ["county", "base_msrp", "legislative_district", "vehicle_location"]
    assert counts_df.count() == 45
    assert_rows_equal(
        counts_df.where("n_missing > 0"),
        [
            *(("raw", name, 8, 1) for name in raw_columns),
            ("raw", "ev_type", 8, 2),
            ("ranged", "base_msrp", 5, 1),
            ("ranged", "vehicle_location", 5, 1),
            ("clean", "vehicle_location", 4, 1),
        ],
    )


def test_counts_duplicates_by_stage(run):
    assert_rows_equal(
        run("duplicates_by_stage"), [("raw", 8, 7, 1), ("clean", 4, 3, 1)]
    )


def test_correlation_report_filters_rows_per_matrix(run):
    # Clean ranges deviate from their mean by -60, -60, 240 and -120; the sum of squares is 79,200.
    denominator = math.sqrt(79_200 * 0.75)

    assert_rows_equal(
        run("correlation_report").where("col_a < col_b"),
        [
            ("range_price", "base_msrp", "electric_range", 4, 240 / denominator),
            (
                "year_district",
                "legislative_district",
                "model_year",
                5,
                0.6 / math.sqrt(1.2 * 0.8),
            ),
            ("range_price_year", "base_msrp", "electric_range", 4, 240 / denominator),
            ("range_price_year", "base_msrp", "model_year", 4, -1 / 3),
            ("range_price_year", "electric_range", "model_year", 4, -120 / denominator),
            ("year_district_clean", "legislative_district", "model_year", 4, 1.0),
        ],
    )


def test_linear_errors_by_segment(spark, tmp_path):
    # Training rows (vehicle 1) fit 100 * range + 1000 * (year - 2000); vehicle 10 is held out.
    rows = [
        registration(1),
        registration(1, electric_range=200, base_msrp=40_000.0),
        registration(1, model_year=2021, base_msrp=31_000.0),
        registration(10, base_msrp=29_000.0),
        registration(10, base_msrp=37_000.0, county=None),
    ]
    data_dir = made_up.write_tables(tmp_path, {"registrations": rows})

    overall_metrics = (2, 33_000.0, 30_000.0, 5000.0)
    assert_rows_equal(
        JOBS["linear_errors_by_segment"](spark, data_dir),
        [
            ("make", "ACME", *overall_metrics),
            ("ev_type", BEV, *overall_metrics),
            ("model_year", "2020", *overall_metrics),
            ("county", "Birch", 1, 29_000.0, 30_000.0, 1000.0),
            ("county", None, 1, 37_000.0, 30_000.0, 7000.0),
        ],
    )


def test_streamed_clean_records(run):
    records_df = run("streamed_clean_records").select(
        "message_id", "make", "electric_range"
    )

    assert_rows_equal(
        records_df, [(1, "ACME", 100.0), (4, "ACME", 100.0), (6, "ACME", 150.0)]
    )


def test_streamed_top_cities(run):
    expected = [
        (JANUARY, 1, "Oak", 2),
        (JANUARY, 2, "Alder", 1),
        (FEBRUARY, 1, "Alder", 1),
    ]

    assert_rows_equal(run("streamed_top_cities"), expected)


def test_streamed_missing_counts(run):
    counts_df = run("streamed_missing_counts")

    assert counts_df.count() == 2 * 14
    assert_rows_equal(
        counts_df.where("n_missing + n_placeholder > 0"),
        [
            (date(2025, 1, 1), "electric_range", 3, 0, 1),
            (date(2025, 1, 1), "base_msrp", 3, 1, 0),
            (date(2025, 2, 1), "city", 3, 1, 0),
            (date(2025, 2, 1), "base_msrp", 3, 1, 0),
        ],
    )
