"""Partial aggregates for mean and variance that can be merged without the source rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from voltscope.functions.sql import as_double, quote_identifier, quote_identifiers
from voltscope.functions.statistics import population_variance
from voltscope.operators.frames import aggregate, derive
from voltscope.operators.projection import filter_not_null


def partial_moments(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Compute each group's count ``n``, sum ``total`` and ``squared_deviations`` from the mean."""
    value_expr = as_double(quote_identifier(value))
    measures = {
        "n": "count(*)",
        "total": f"sum({value_expr})",
        "squared_deviations": f"{population_variance(value_expr)} * count(*)",
    }
    return aggregate(filter_not_null(df, value), by, measures)


def merge_moments(partials_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge ``partial_moments`` results into one row of moments per group.

    Squared deviations within and between the partial aggregates are summed, which avoids the
    precision loss of a raw sum of squares when the mean is large. Each window holds only one row
    per partial aggregate.
    """
    window = f"OVER (PARTITION BY {', '.join(quote_identifiers(by))})"
    centered_df = derive(
        partials_df, {"_offset": f"total / n - sum(total) {window} / sum(n) {window}"}
    )
    measures = {
        "n": "sum(n)",
        "total": "sum(total)",
        "squared_deviations": "sum(squared_deviations + n * _offset * _offset)",
    }
    return aggregate(centered_df, by, measures)


def finalize_moments(moments_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``n``, ``mean`` and the sample ``std`` from one row of moments per group."""
    std = "sqrt(try_divide(squared_deviations, n - 1)) AS std"
    return moments_df.selectExpr(*quote_identifiers(by), "n", "total / n AS mean", std)
