"""Jobs that compute the data for the range and price charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltscope.plans import inputs
from voltscope.plans.shared_sql import NAMED_ROWS, PRICED_ROWS, SEGMENT
from voltscope.registry import charts

_RANGES_BY_MAKE = f"""(
    SELECT vehicle_id, make, electric_range FROM {NAMED_ROWS}
    WHERE electric_range <> 0 AND make IS NOT NULL
)"""
_FENCED_RANGES = f"""{_RANGES_BY_MAKE} JOIN (
    SELECT make,
        quantile_cont(electric_range::DOUBLE, 0.25) AS q1,
        quantile_cont(electric_range::DOUBLE, 0.5) AS q2,
        quantile_cont(electric_range::DOUBLE, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
    FROM {_RANGES_BY_MAKE} GROUP BY make
) USING (make)"""


def _axis(name: str, column: str, bins: int) -> str:
    """Build SQL for the global axis start and width, and each row's bin and lower bin edge."""
    min_expr, max_expr = (
        f"{agg_fn}({column}::DOUBLE) OVER ()" for agg_fn in ("min", "max")
    )
    margin = f"IF({min_expr} = {max_expr}, 0.5, 0)"
    return f"""{min_expr} - {margin} AS {name}_start,
        {max_expr} + {margin} - {name}_start AS {name}_width,
        least(floor(({column} - {name}_start) * {bins} / {name}_width), {bins - 1})::INT
            AS {name}_bin,
        {name}_start + {name}_bin * {name}_width / {bins} AS {name}_low"""


_BOTH_AXES = (
    f"{_axis('range', 'electric_range', 50)}, {_axis('price', 'base_msrp', 50)}"
)


def range_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of electric range with 20 equal-width bins."""
    return charts.range_histogram(inputs.registrations(spark, data_dir))


RANGE_HISTOGRAM_SQL = f"""
WITH binned AS (
    SELECT {_axis("range", "electric_range", 20)} FROM registrations WHERE electric_range <> 0
),
bins AS (
    SELECT *, unnest(range(20))::INT AS range_bin
    FROM (SELECT DISTINCT range_start AS low, range_width AS width FROM binned)
)
SELECT range_bin, low + range_bin * width / 20 AS bin_low,
    low + (range_bin + 1) * width / 20 AS bin_high, count(range_low) AS n
FROM bins LEFT JOIN binned USING (range_bin) GROUP BY ALL
"""


def range_price_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of range and price on a 50 by 50 grid."""
    return charts.range_price_density(inputs.registrations(spark, data_dir))


RANGE_PRICE_DENSITY_SQL = f"""
SELECT range_bin, price_bin, range_low, price_low, count(*) AS n
FROM (SELECT {_BOTH_AXES} FROM {PRICED_ROWS}) GROUP BY ALL
"""


def range_price_density_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 2D histograms of range and price for BEVs and PHEVs on a shared grid."""
    return charts.range_price_density_by_segment(inputs.registrations(spark, data_dir))


RANGE_PRICE_DENSITY_BY_SEGMENT_SQL = f"""
SELECT segment, range_bin, price_bin, range_low, price_low, count(*) AS n
FROM (SELECT {SEGMENT} AS segment, {_BOTH_AXES} FROM {PRICED_ROWS} WHERE segment IS NOT NULL)
GROUP BY ALL
"""


def range_price_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uniformly sample 1,000 BEVs and 1,000 PHEVs for a scatter plot."""
    return charts.range_price_sample(inputs.registrations(spark, data_dir))


def range_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts of electric range per make."""
    return charts.range_boxes(inputs.registrations(spark, data_dir))


RANGE_BOXES_SQL = f"""
SELECT make, count(*) AS n,
    least(min(electric_range) FILTER (electric_range >= low_fence), q1) AS whisker_low,
    q1, q2, q3,
    greatest(max(electric_range) FILTER (electric_range <= high_fence), q3) AS whisker_high,
    count(*) FILTER (electric_range < low_fence OR electric_range > high_fence) AS n_outliers
FROM {_FENCED_RANGES} GROUP BY make, q1, q2, q3
"""


def range_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vehicles whose range is an outlier for their make."""
    return charts.range_outliers(inputs.registrations(spark, data_dir))


RANGE_OUTLIERS_SQL = f"""
SELECT vehicle_id, make, electric_range, IF(electric_range < low_fence, 'low', 'high') AS side
FROM {_FENCED_RANGES} WHERE electric_range < low_fence OR electric_range > high_fence
"""


def range_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean range per make, with a 95% normal confidence interval."""
    return charts.range_bars(inputs.registrations(spark, data_dir))


RANGE_BARS_SQL = f"""
SELECT make, count(*) AS n, avg(electric_range) AS avg_range,
    avg_range - 1.959964 * stddev_samp(electric_range) / sqrt(n) AS ci_low,
    avg_range + 1.959964 * stddev_samp(electric_range) / sqrt(n) AS ci_high
FROM {_RANGES_BY_MAKE} GROUP BY make
"""


def range_bars_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean range per make, with a 95% confidence interval from 1,000 bootstrap resamples."""
    return charts.plot_bootstrap_range_bars(inputs.registrations(spark, data_dir))
