"""Tests for chart statistics and correlations across many partitions, checked against NumPy."""

from __future__ import annotations

import math
import statistics
from itertools import product

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparison import assert_rows_equal, collect_column, connect_duckdb
from voltscope.functions.statistics import pearson
from voltscope.operators import binning, correlation, intervals, profiling, quantiles
from voltscope.operators.frames import aggregate
from voltscope.plans import charts

pytestmark = pytest.mark.usefixtures("many_partitions")

KEY, VALUE = "a key", "a.value"


@pytest.fixture(scope="module")
def grouped(table):
    """Return a factory that builds a key/value DataFrame from a mapping of keys to value lists."""

    def build_df(groups):
        rows = [(key, value) for key, values in groups.items() for value in values]
        return table(rows, f"`{KEY}` string, `{VALUE}` double")

    return build_df


@pytest.mark.parametrize(
    "values", [[100, 200, 300, 150, 100, 900], [7, 7], [-3, 5, 1, 4.99]]
)
def test_histogram_matches_numpy(grouped, values):
    counts, edges = np.histogram(values, bins=4)

    result = binning.histogram(
        grouped({"a": [*values, None, math.nan, math.inf]}), VALUE, bins=4
    )

    assert_rows_equal(
        result, zip(range(4), edges[:-1].tolist(), edges[1:].tolist(), counts.tolist())
    )


def test_histogram_handles_full_double_range(grouped):
    result = binning.histogram(grouped({"a": [-1.6e308, 1.0, 1.6e308]}), VALUE, bins=2)

    assert_rows_equal(result, [(0, -1.6e308, 0.0, 1), (1, 0.0, 1.6e308, 2)])


def test_scatter_computes_shared_axes_from_selected_segments_only(table):
    df = table(
        [("p", 0, 0), ("q", 10, 20), ("other", 99, 99)], "kind string, x int, y int"
    )

    grid_df = binning.scatter_by_segment(
        df, "x", "y", "kind", {"P": "p", "Q": "q"}, bins=2
    )

    assert_rows_equal(grid_df, [("P", 0, 0, 0.0, 0.0, 1), ("Q", 1, 1, 5.0, 10.0, 1)])


@given(
    st.dictionaries(st.sampled_from("abc"), st.lists(st.integers(-9, 9), min_size=1))
)
def test_quantiles_match_numpy(grouped, groups):
    levels = {"least": 0, "tenth": 0.1, "median": 0.5, "greatest": 1}

    result = quantiles.exact_quantiles(grouped(groups), KEY, VALUE, levels)

    probabilities = list(levels.values())
    assert_rows_equal(
        result,
        [(key, *np.quantile(xs, probabilities).tolist()) for key, xs in groups.items()],
    )


def test_quartiles_of_group_spanning_many_partitions(grouped):
    values = np.random.default_rng(1).lognormal(size=5001)

    result = quantiles.exact_quantiles(grouped({"a": values}), KEY, VALUE)

    assert_rows_equal(result, [("a", *np.quantile(values, [0.25, 0.5, 0.75]).tolist())])


def test_box_plot_stats_and_outliers(grouped):
    df = grouped(
        {
            "usual": [100, 100, 150, 200, 300, 900],
            "on the fence": [0, 2, 3, 4, 7],
            "flat box": [1, 5, 5, 5, 5, 5],
            "whisker inside": [0, 100, 100, 100],
            "single": [3, math.nan],
            None: [1],
        }
    )

    assert_rows_equal(
        quantiles.box_stats(df, KEY, VALUE),
        [
            ("usual", 6, 100.0, 112.5, 175.0, 275.0, 300.0, 1),
            ("on the fence", 5, 0.0, 2.0, 3.0, 4.0, 7.0, 0),
            ("flat box", 6, 5.0, 5.0, 5.0, 5.0, 5.0, 1),
            ("whisker inside", 4, 75.0, 75.0, 100.0, 100.0, 100.0, 1),
            ("single", 1, 3.0, 3.0, 3.0, 3.0, 3.0, 0),
        ],
    )
    assert_rows_equal(
        quantiles.box_outliers(df, KEY, VALUE),
        [
            ("usual", 900.0, "high"),
            ("flat box", 1.0, "low"),
            ("whisker inside", 0.0, "low"),
        ],
    )


def test_normal_confidence_intervals(grouped):
    df = grouped({"pair": [1, 3], "single": [4], "flat": [0.5] * 9})

    assert_rows_equal(
        intervals.mean_ci(df, KEY, VALUE, level=0.99),
        [
            ("pair", 2, 2.0, 2 - 2.575829, 2 + 2.575829),
            ("single", 1, 4.0, None, None),
            ("flat", 9, 0.5, 0.5, 0.5),
        ],
    )


@pytest.mark.parametrize("chunk_size", [7, 2048])
def test_bootstrap_ci_matches_numpy_resampling(grouped, chunk_size):
    rng = np.random.default_rng(2)
    groups = {
        "pair": [10, 20],
        "lopsided": [1] * 11 + [1000],
        "flat": [3] * 7,
        "far from zero": 1e6 + rng.normal(size=300),
        "long tail": rng.lognormal(sigma=1.5, size=80),
    }

    result = intervals.mean_ci_bootstrap(
        grouped(groups), KEY, VALUE, chunk_size=chunk_size
    )

    assert result.count() == len(groups)
    for key, n, mean, low, high in result.collect():
        means = rng.choice(groups[key], size=(20_000, n)).mean(axis=1)
        bounds = np.quantile(means, [0.005, 0.06, 0.94, 0.995])
        assert (n, mean) == (len(groups[key]), pytest.approx(np.mean(groups[key])))
        assert bounds[0] <= low <= bounds[1] and bounds[2] <= high <= bounds[3], key


@pytest.mark.parametrize("folder", ["medium_data", "odd_data", "empty_data"])
def test_bootstrap_ci_matches_normal_ci_for_large_samples(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    normal_cis = {
        make: stats
        for make, *stats in connect_duckdb(data_dir)
        .sql(charts.RANGE_BARS_SQL)
        .fetchall()
    }

    rows = charts.range_bars_bootstrap(spark, data_dir).collect()

    assert len(rows) == len(normal_cis)
    for row in rows:
        n, mean, low, high = normal_cis[row.make]
        assert (row.n, row.avg_range) == (n, pytest.approx(mean))
        assert (row.ci_low is None) == (row.ci_high is None) == (n == 1)
        if n >= 500:
            assert (row.ci_low, row.ci_high) == pytest.approx(
                (low, high), abs=(high - low) / 6
            )


@pytest.mark.parametrize("complete_rows_only", [False, True])
def test_correlations_match_pandas(spark, complete_rows_only):
    rng = np.random.default_rng(3)
    values = rng.normal(size=(400, 3)) @ rng.normal(size=(3, 3)) + [0, 1e6, -50]
    values[rng.random(values.shape) < 0.2] = math.nan
    input_pdf = pd.DataFrame(values, columns=["x", "n", VALUE])
    correlate = (
        correlation.corr_matrix if complete_rows_only else correlation.corr_pairs
    )

    result = correlate(spark.createDataFrame(input_pdf), list(input_pdf.columns))

    pdf = input_pdf.dropna() if complete_rows_only else input_pdf
    assert_rows_equal(
        result,
        [
            (
                a,
                b,
                int((pdf[a].notna() & pdf[b].notna()).sum()),
                float(pdf[a].corr(pdf[b])),
            )
            for a, b in product(input_pdf.columns, repeat=2)
        ],
    )


def test_correlation_with_constant_column_is_null(spark):
    df = spark.range(0, 21, 1, 3).selectExpr("id", "0.1D AS flat")

    result = correlation.corr_pairs(df, ["id", "flat"]).orderBy("col_a", "col_b")

    assert collect_column(result, "pearson_r") == [None, None, None, 1.0]


EXTREME_VALUE_COLUMNS = {
    "ordinary": [1.0, 5.0, 2.0, 9.0, 4.0, 3.0],
    "one_outlier": [3e4, 1e200, 5e4, 2e4, None, 1e4],
    "near_the_limit": [1.7e308, 1.1e308, None, 1.6e308, 0.9e308, 1.2e308],
    "either_side_of_huge": [2e144, 5e144, -4e144, 1e144, 3e144, 9e144],
    "negative": [-1e300, -3e299, 7.0, -2e300, -1e160, None],
    "huge_where_others_are_unknown": [4.0, 1.0, 8.0, 2.0, 1e250, 6.0],
}


@pytest.fixture(scope="module")
def huge_values(table):
    return table(
        zip(*EXTREME_VALUE_COLUMNS.values()),
        ", ".join(f"{name} double" for name in EXTREME_VALUE_COLUMNS),
    )


def scaled_correlation(a, b):
    """Return the non-null pair count and NumPy's correlation after max-abs scaling each column."""
    pairs = np.array(
        [
            pair
            for pair in zip(EXTREME_VALUE_COLUMNS[a], EXTREME_VALUE_COLUMNS[b])
            if None not in pair
        ]
    )
    return len(pairs), float(np.corrcoef((pairs / np.abs(pairs).max(axis=0)).T)[0, 1])


def test_mean_and_stddev_handle_extreme_values(huge_values):
    non_null = {
        name: [x for x in xs if x is not None]
        for name, xs in EXTREME_VALUE_COLUMNS.items()
    }

    summary_df = profiling.describe_numeric(huge_values, list(EXTREME_VALUE_COLUMNS))

    expected = [
        (name, statistics.mean(xs), statistics.stdev(xs))
        for name, xs in non_null.items()
    ]
    assert_rows_equal(
        summary_df.select("column_name", "mean_value", "std_dev"), expected
    )


def test_pairwise_correlation_handles_extreme_values(huge_values):
    result = correlation.corr_pairs(huge_values, list(EXTREME_VALUE_COLUMNS))

    pairs = product(EXTREME_VALUE_COLUMNS, repeat=2)
    assert_rows_equal(result, [(a, b, *scaled_correlation(a, b)) for a, b in pairs])


def test_pearson_aggregate_handles_extreme_values(huge_values):
    pairs = list(product(EXTREME_VALUE_COLUMNS, repeat=2))
    pair_exprs = (
        (f"IF({b} IS NULL, NULL, {a})", f"IF({a} IS NULL, NULL, {b})") for a, b in pairs
    )
    stack_args = ", ".join(
        f"{index}, {x}, {y}" for index, (x, y) in enumerate(pair_exprs)
    )
    df = huge_values.selectExpr(f"stack({len(pairs)}, {stack_args}) AS (place, x, y)")

    result = aggregate(df, ["place"], {"r": pearson("x", "y")})

    assert_rows_equal(result, enumerate(scaled_correlation(a, b)[1] for a, b in pairs))
