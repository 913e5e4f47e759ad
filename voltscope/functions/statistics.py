"""Aggregates that remain well defined for constant input and very large values.

Merging partial moments introduces floating-point error, so a constant column can show a tiny
variance and an arbitrary correlation. Comparing min and max detects constant columns exactly.

Squaring a very large value overflows, so scaled-down values are also aggregated in the same
pass. The scale factor is a power of two, so dividing by it loses no precision.
"""

from __future__ import annotations

from voltscope.functions.missing import finite_or_null
from voltscope.functions.sql import Sql, as_double, literal, null_unless

# Up to this magnitude, the sum of squares of 2**60 values is finite.
OVERFLOW_THRESHOLD = literal(2.0**480)
OVERFLOW_SCALE = literal(2.0**600)
# Values below this magnitude are lost to rounding when added to one that needs scaling.
UNDERFLOW_THRESHOLD = literal(2.0**400)


def is_non_constant(value: Sql) -> Sql:
    """Check whether the group has multiple distinct non-null values; null if it has none."""
    return f"(min({value}) < max({value}))"


def mean(value: Sql) -> Sql:
    """Compute the mean, even if the sum of the values overflows."""
    return _overflow_safe_aggregate("avg", value)


def population_variance(value: Sql) -> Sql:
    """Compute the population variance (divisor n); exactly 0 for constant input."""
    return f"IF(NOT {is_non_constant(value)}, 0D, var_pop({value}))"


def sample_std(value: Sql) -> Sql:
    """Compute the standard deviation (divisor n - 1); null if n < 2, exactly 0 if constant."""
    stddev = _overflow_safe_aggregate("stddev_samp", value)
    return f"IF(count({value}) > 1 AND NOT {is_non_constant(value)}, 0D, {stddev})"


def pearson(x: Sql, y: Sql) -> Sql:
    """Compute the Pearson correlation; null if either input is constant.

    ``x`` and ``y`` must be null in the same rows.
    """

    def correlate(a: Sql, b: Sql) -> Sql:
        return f"try_divide(covar_pop({a}, {b}), stddev_pop({a}) * stddev_pop({b}))"

    def correlate_with_y(a: Sql) -> Sql:
        return f"IF({_has_overflow_risk(y)}, {correlate(a, _scale_down(y))}, {correlate(a, y)})"

    correlation = f"IF({_has_overflow_risk(x)}, {correlate_with_y(_scale_down(x))}, {correlate_with_y(x)})"
    return null_unless(f"{is_non_constant(x)} AND {is_non_constant(y)}", correlation)


def root_mean_squared_error(predicted: Sql, actual: Sql) -> Sql:
    """Compute RMSE over rows where both values are non-null; null if there are none."""
    return f"sqrt(avg(pow(({predicted}) - ({actual}), 2)))"


def _overflow_safe_aggregate(agg_name: str, value: Sql) -> Sql:
    """Aggregate with a fallback to scaled values on overflow. Requires f(c * x) = c * f(x)."""
    unscaled = finite_or_null(f"{agg_name}({value})")
    return f"ifnull({unscaled}, {agg_name}({_scale_down(value)}) * {OVERFLOW_SCALE})"


def _has_overflow_risk(value: Sql) -> Sql:
    return (
        f"(min({value}) < -{OVERFLOW_THRESHOLD} OR max({value}) > {OVERFLOW_THRESHOLD})"
    )


def _scale_down(value: Sql) -> Sql:
    """Divide by ``OVERFLOW_SCALE``, flushing smaller values to zero because underflow is slow."""
    return f"IF(abs({as_double(value)}) < {UNDERFLOW_THRESHOLD}, 0D, ({value}) / {OVERFLOW_SCALE})"
