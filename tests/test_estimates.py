"""Tests for sketches and sampling against exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter

import numpy as np
import pytest

from tests.comparison import assert_rows_equal, collect_column, connect_duckdb
from voltscope.operators import sampling
from voltscope.operators.sampling import sample_per_group
from voltscope.operators.sketches import approx_distinct_counts, approx_frequent_values
from voltscope.plans import charts, estimates
from voltscope.plans.shared_sql import NAMED_ROWS, PRICED, PRICED_ROWS, SEGMENT
from voltscope.registry.schema import REGISTRY_COLUMNS


@pytest.fixture(scope="module", params=["medium_data", "odd_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def exactly(data_dir):
    """Yield a function that runs a SQL query in DuckDB and returns all rows."""
    with connect_duckdb(data_dir) as connection:
        yield lambda sql: connection.sql(sql).fetchall()


def test_approx_column_cardinality(spark, data_dir, exactly):
    approx_counts = dict(estimates.approx_column_variety(spark, data_dir).collect())

    assert tuple(approx_counts) == REGISTRY_COLUMNS
    for name, estimate in approx_counts.items():
        exact_count = len(exactly(f"SELECT DISTINCT {name} FROM registrations"))
        assert estimate == pytest.approx(exact_count, rel=0.03)


def test_approx_vehicles_by_county_with_totals(spark, data_dir, exactly):
    groups = exactly(
        """SELECT county, year(registered_on) AS y, count(*), count(DISTINCT vehicle_id)
        FROM registrations WHERE county IS NOT NULL AND registered_on IS NOT NULL
        GROUP BY CUBE (county, y) HAVING count(*) > 0"""
    )

    rows = estimates.approx_vehicles_by_county(spark, data_dir).collect()

    assert len(rows) == len(groups)
    assert {row[:2]: row[2:] for row in rows} == {
        (county, year): (n_rows, pytest.approx(n_vehicles, rel=0.03))
        for county, year, n_rows, n_vehicles in groups
    }


def test_approx_price_quartiles(spark, data_dir, exactly):
    prices = dict(
        exactly(f"""SELECT make, list(base_msrp ORDER BY base_msrp) FROM {NAMED_ROWS}
            WHERE make IS NOT NULL AND {PRICED} GROUP BY make""")
    )

    rows = estimates.approx_price_quartiles(spark, data_dir).collect()

    assert {row.make: row.n for row in rows} == {
        make: len(xs) for make, xs in prices.items()
    }
    for make, n, *quartiles in rows:
        for quantile, value in zip([0.25, 0.5, 0.75], quartiles, strict=True):
            min_rank = bisect_left(prices[make], value) + 1
            max_rank = bisect_right(prices[make], value)
            tolerance = 0.001 * n + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * n <= max_rank + tolerance
            )


def test_approx_frequent_locations(spark, data_dir, exactly):
    counts = dict(
        exactly("SELECT vehicle_location, count(*) FROM registrations GROUP BY ALL")
    )
    counts.pop(None, None)
    total = sum(counts.values())

    approx_counts = dict(estimates.approx_frequent_locations(spark, data_dir).collect())

    assert {location for location, n in counts.items() if n >= 0.005 * total} <= set(
        approx_counts
    )
    for location, estimate in approx_counts.items():
        assert counts[location] >= 0.004 * total
        assert estimate == pytest.approx(counts[location], abs=0.001 * total)


def test_sketches_stay_accurate_when_cardinality_exceeds_capacity(spark):
    value_expr = "CASE WHEN id < 1000 THEN -1 WHEN id % 199 = 0 THEN -2 WHEN id % 251 = 0 THEN -3 END"
    df = spark.range(0, 200_000, 1, 70).selectExpr(f"ifnull({value_expr}, id) AS `a.b`")

    frequent = dict(approx_frequent_values(df, "a.b", share=0.005).collect())

    assert frequent == {
        -1: pytest.approx(1000, abs=200),
        -2: pytest.approx(1000, abs=200),
    }
    estimate = approx_distinct_counts(df).first().approx_distinct
    assert estimate == pytest.approx(df.distinct().count(), rel=0.03)


def test_chart_sample_matches_segment_distribution(spark, data_dir, exactly):
    population = exactly(
        f"SELECT {SEGMENT}, vehicle_id, electric_range, base_msrp FROM {PRICED_ROWS}"
    )

    sample = [
        tuple(row) for row in charts.range_price_sample(spark, data_dir).collect()
    ]

    assert Counter(sample) <= Counter(population)
    for segment in ("BEV", "PHEV"):
        for column_index in (1, 2, 3):
            all_values, sample_values = (
                sorted(row[column_index] for row in rows if row[0] == segment)
                for rows in (population, sample)
            )
            assert len(sample_values) == min(1000, len(all_values))
            for value in sample_values:
                cdfs = [
                    bisect_right(values, value) / len(values)
                    for values in (all_values, sample_values)
                ]
                assert cdfs[0] == pytest.approx(cdfs[1], abs=0.07)


def test_duplicates_are_sampled_proportionally_regardless_of_partitioning(spark):
    value_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 3 = 1 THEN id % 300 ELSE 300 + id END AS value"
    df = spark.range(30_000).selectExpr("'all' AS segment", value_expr)

    sample = sample_per_group(df, "segment", 900)

    bin_counts, _ = np.histogram(
        collect_column(sample, "value"), bins=[-1, 0, 300, 40_000]
    )
    assert bin_counts.sum() == 900 and bin_counts == pytest.approx([300] * 3, abs=50)
    assert_rows_equal(
        sample_per_group(df.repartition(5), "segment", 900), sample.collect()
    )


def test_candidate_filter_reduces_shuffle_without_changing_sample(spark, monkeypatch):
    segment_expr = "IF(id < 20, NULL, id % 2) AS segment"
    input_df = spark.range(400_000).selectExpr(
        segment_expr, "IF(id % 3 = 0, id % 9000, id) AS value"
    )
    filter_candidates = sampling._possible_winners
    candidate_counts = []

    def count_without_filtering(df, *args):
        candidate_counts.append(filter_candidates(df, *args).distinct().count())
        return df

    sample = sample_per_group(input_df, "segment", 50).collect()
    monkeypatch.setattr(sampling, "_possible_winners", count_without_filtering)

    assert_rows_equal(sample_per_group(input_df, "segment", 50), sample)
    assert len(sample) == 120 and candidate_counts[0] < 40_000
