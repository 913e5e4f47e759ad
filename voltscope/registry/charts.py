"""Small datasets for range and price charts, usable with any plotting library."""

from __future__ import annotations

from pyspark.sql import DataFrame

from voltscope.functions.sql import Sql, null_unless
from voltscope.operators import binning, intervals, quantiles
from voltscope.operators.frames import aggregate
from voltscope.operators.sampling import sample_per_group
from voltscope.operators.trends import monthly_trend
from voltscope.registry.cleaning import (
    filter_known_range_and_price,
    filter_known_range,
    filter_and_label_segments,
)
from voltscope.registry.rules import HAS_PRICE, PRICE, RANGE, SEGMENTS, VEHICLE_ID
from voltscope.runtime import materialize

_GRID_NAMES = {
    "x_bin": "range_bin",
    "y_bin": "price_bin",
    "x_low": "range_low",
    "y_low": "price_low",
}


def registration_trend(registrations: DataFrame) -> DataFrame:
    """Count registrations per month for a line chart."""
    return monthly_trend(registrations, "registered_on").orderBy("month_end")


def range_counts(registrations: DataFrame) -> DataFrame:
    """Compute the row count and min/max known price per make, type and known range.

    Passing the result as ``counts`` lets the histogram and box plot skip scanning the registry,
    and reduces a density grid from two scans to one.
    """
    price_expr = null_unless(HAS_PRICE, PRICE)
    agg_exprs = {
        "n": "count(*)",
        "price_span": f"array(min({price_expr}), max({price_expr}))",
    }
    return materialize(
        aggregate(
            filter_known_range(registrations), ["make", "ev_type", RANGE], agg_exprs
        )
    )


def range_histogram(
    registrations: DataFrame, bins: int = 20, counts: DataFrame | None = None
) -> DataFrame:
    """Compute a histogram of the known ranges."""
    ranges_df, weight = _get_ranges_with_weight(registrations, counts)
    return binning.histogram(ranges_df, RANGE, bins, weight).withColumnRenamed(
        "bin", "range_bin"
    )


def range_price_density(
    registrations: DataFrame, bins: int = 50, counts: DataFrame | None = None
) -> DataFrame:
    """Compute a 2D histogram of range and price, to avoid plotting one point per vehicle."""
    points_df = filter_known_range_and_price(registrations)
    bounds_df = _get_price_extremes(counts)
    grid_df = binning.scatter_density(points_df, RANGE, PRICE, bins, extremes=bounds_df)
    return grid_df.withColumnsRenamed(_GRID_NAMES)


def range_price_density_by_segment(
    registrations: DataFrame, bins: int = 50, counts: DataFrame | None = None
) -> DataFrame:
    """Compute 2D histograms of range and price for BEVs and PHEVs, with shared bin edges."""
    points_df = filter_known_range_and_price(registrations)
    bounds_df = _get_price_extremes(counts)
    grid_df = binning.scatter_by_segment(
        points_df, RANGE, PRICE, "ev_type", SEGMENTS, bins, bounds_df
    )
    return grid_df.withColumnsRenamed(_GRID_NAMES)


def range_price_sample(registrations: DataFrame, size: int = 1000) -> DataFrame:
    """Return range and price for a stratified sample of ``size`` vehicles per segment."""
    points_df = filter_and_label_segments(
        filter_known_range_and_price(registrations)
    ).select("segment", VEHICLE_ID, RANGE, PRICE)
    return sample_per_group(points_df, "segment", size)


def range_boxes(registrations: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Compute box plot statistics of range per make."""
    ranges_df, weight = _get_ranges_with_weight(registrations, counts)
    return quantiles.box_stats(ranges_df, "make", RANGE, weight=weight)


def range_outliers(registrations: DataFrame) -> DataFrame:
    """Return the vehicles that are outliers in the box plot of range per make."""
    ranges_df = filter_known_range(registrations).select(VEHICLE_ID, "make", RANGE)
    return quantiles.box_outliers(ranges_df, "make", RANGE)


def range_bars(registrations: DataFrame) -> DataFrame:
    """Compute mean range per make with 95% normal confidence intervals for a bar chart."""
    return intervals.mean_ci(
        filter_known_range(registrations), "make", RANGE, output="avg_range"
    )


def plot_bootstrap_range_bars(registrations: DataFrame) -> DataFrame:
    """Compute mean range per make with 95% bootstrap confidence intervals, suited to rare makes."""
    ranges_df = filter_known_range(registrations)
    return intervals.mean_ci_bootstrap(ranges_df, "make", RANGE, output="avg_range")


def _get_ranges_with_weight(
    registrations: DataFrame, counts: DataFrame | None
) -> tuple[DataFrame, Sql]:
    return (filter_known_range(registrations), "1") if counts is None else (counts, "n")


def _get_price_extremes(counts: DataFrame | None) -> DataFrame | None:
    if counts is None:
        return None
    return counts.selectExpr("ev_type", RANGE, f"explode(price_span) AS {PRICE}")
