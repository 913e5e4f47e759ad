"""Distribution drift between a baseline and later periods."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from voltscope.functions.sql import (
    Sql,
    as_double,
    quote_identifier,
    literal,
    null_unless,
    named_struct,
)
from voltscope.operators.frames import aggregate
from voltscope.operators.ordering import value_frequencies, with_cumulative_counts


def compute_drift(
    baseline_df: DataFrame,
    current_df: DataFrame,
    period: str,
    numeric_exprs: Mapping[str, Sql],
    categorical_exprs: Mapping[str, Sql],
) -> DataFrame:
    """Compute exact drift as ``(period, column_name, n_baseline, n_period, distance)``.

    Nulls are ignored. The distance is Kolmogorov-Smirnov for numeric columns and total variation
    for categorical columns, or null if either side has no values. Both metrics only need to be
    evaluated at the values observed in the period, so the baseline is ranked once for all periods.
    Ranking is range-partitioned, so no task has to hold all of a column's values.
    """
    values = {
        **{
            name: _value(as_double(value), "NULL")
            for name, value in numeric_exprs.items()
        },
        **{name: _value("NULL", value) for name, value in categorical_exprs.items()},
    }
    pairs = ", ".join(f"{literal(name)}, {value}" for name, value in values.items())
    stack_expr = f"stack({len(values)}, {pairs}) AS (column_name, value)"
    is_not_null = "int(value.number IS NOT NULL OR value.category IS NOT NULL)"

    keyed_df = current_df.selectExpr(quote_identifier(period), stack_expr).selectExpr(
        f"struct({quote_identifier(period)}, column_name) AS key", "value"
    )
    counts_df = value_frequencies(keyed_df, "key", "value", weight=is_not_null)
    # Add the periods' values to the baseline with zero weight to evaluate its CDF at those points.
    eval_points_df = counts_df.selectExpr("_key.column_name", "_value", "0")
    weighted_df = (
        baseline_df.selectExpr(stack_expr)
        .selectExpr("*", f"{is_not_null} AS n")
        .union(eval_points_df)
    )
    reference_df = with_cumulative_counts(
        value_frequencies(weighted_df, "column_name", "value", weight="n")
    )

    baseline_dist_df = reference_df.selectExpr(
        "_key AS column_name", "_value", *_distribution_columns("baseline")
    )
    period_dist_df = with_cumulative_counts(counts_df).selectExpr(
        "_key.*", "_value", *_distribution_columns("period")
    )
    cdf_diff = "below_period - below_baseline"
    pmf_diff = "at_period - at_baseline"
    distance = f"""IF(
        count(_value.number) > 0,
        max(greatest(abs({cdf_diff}), abs({cdf_diff} + {pmf_diff}))),
        sum(greatest({pmf_diff}, 0))
    )"""
    measures = {
        "n_baseline": "max(total_baseline)",
        "n_period": "max(total_period)",
        "distance": null_unless(
            "max(total_baseline) > 0 AND max(total_period) > 0", distance
        ),
    }
    joined_df = period_dist_df.join(baseline_dist_df, ["column_name", "_value"])
    return aggregate(joined_df, [period, "column_name"], measures)


def _value(number: Sql, category: Sql) -> Sql:
    return named_struct(
        {"number": f"double({number})", "category": f"string({category})"}
    )


def _distribution_columns(suffix: str) -> list[Sql]:
    return [
        f"_total AS total_{suffix}",
        f"try_divide(_below, _total) AS below_{suffix}",
        f"try_divide(_n, _total) AS at_{suffix}",
    ]
