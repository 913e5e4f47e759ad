"""Pearson correlations in long format: ``(col_a, col_b, n, pearson_r)``.

There is one row per ordered column pair, including self-pairs, and all pairs are computed in a
single pass. Null, NaN and infinite values are treated as missing. ``pearson_r`` is null if either
column is constant.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame

from voltscope.functions.missing import finite_or_null
from voltscope.functions.sql import (
    Sql,
    alias_expressions,
    all_of,
    array,
    quote_identifier,
    literal,
    null_unless,
    named_struct,
)
from voltscope.functions.statistics import OVERFLOW_THRESHOLD, OVERFLOW_SCALE
from voltscope.operators.frames import aggregate, derive


@dataclass(frozen=True)
class Section:
    """Specification of one correlation matrix.

    Each pair uses the rows where both of its columns and all ``requires`` columns are non-missing.
    """

    columns: Sequence[str]
    requires: Sequence[str] = ()


def corr_pairs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Correlate each pair over the rows where neither value is missing (pairwise deletion)."""
    return corr_sections(df, {"": Section(columns)}).drop("section")


def corr_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Correlate all pairs over rows where none of ``columns`` is missing (listwise deletion)."""
    return corr_sections(df, {"": Section(columns, requires=columns)}).drop("section")


def corr_sections(df: DataFrame, sections: Mapping[str, Section]) -> DataFrame:
    """Compute multiple correlation matrices, identified by the ``section`` column.

    Rows are grouped by missingness pattern, and one covariance matrix is computed per pattern.
    Each pair then pools the patterns that have its required columns, so the per-row cost is
    independent of the number of sections and row subsets.
    """
    names = sorted(
        {
            name
            for section in sections.values()
            for name in (*section.columns, *section.requires)
        }
    )
    pairs = array(
        named_struct(
            {
                "section": literal(section_name),
                "col_a": literal(a),
                "col_b": literal(b),
                "x": literal(names.index(min(a, b))),
                "y": literal(names.index(max(a, b))),
                "needs": array(
                    literal(names.index(name)) for name in (a, b, *section.requires)
                ),
            }
        )
        for section_name, section in sections.items()
        for a, b in product(section.columns, repeat=2)
    )
    moments_df = (
        _moments_by_pattern(df, names)
        .selectExpr("*", f"inline({pairs})")
        .where("n = 0 OR forall(needs, place -> huge[place] IS NOT NULL)")
    )
    return _pooled_correlation(moments_df, ["section", "col_a", "col_b"])


def _moments_by_pattern(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute the moments of each pattern, as arrays in the order of ``names``.

    A pattern classifies each value as missing, within the overflow threshold or above it. Values
    above it are scaled down so that their squares do not overflow. A placeholder row with n = 0
    is appended to handle empty input.
    """
    values = {
        f"value_{index}": finite_or_null(quote_identifier(name))
        for index, name in enumerate(names)
    }
    overflow_flags = {
        f"huge_{value}": f"abs({value}) > {OVERFLOW_THRESHOLD}" for value in values
    }
    scaled = {
        f"scaled_{v}": f"IF(huge_{v}, {v} / {OVERFLOW_SCALE}, {v})" for v in values
    }
    measures = {
        "n": "count(*)",
        "huge": array(overflow_flags),
        "mean": array(f"avg({value})" for value in scaled),
        "low": array(f"min({value})" for value in values),
        "high": array(f"max({value})" for value in values),
        "covariance": array(
            array(f"covar_pop({min(a, b)}, {max(a, b)})" for b in scaled)
            for a in scaled
        ),
    }
    scaled_df = reduce(
        derive, [overflow_flags, scaled], df.selectExpr(*alias_expressions(values))
    )
    moments_df = aggregate(scaled_df, list(overflow_flags), measures)
    return moments_df.unionByName(
        df.sparkSession.sql("SELECT 0L AS n"), allowMissingColumns=True
    )


def _pooled_correlation(moments_df: DataFrame, pair_keys: Sequence[str]) -> DataFrame:
    """Compute each pair's correlation by summing within-pattern and between-pattern covariances.

    Columns ``x`` and ``y`` hold the pair's indices into the moment arrays.
    """
    window = f"OVER (PARTITION BY {', '.join(pair_keys)})"
    # If any of a pair's patterns was scaled to avoid overflow, rescale the others to match.
    scale_factors = {
        f"unit_{v}": f"IF(any(huge[{v}]) {window} AND NOT huge[{v}], {OVERFLOW_SCALE}, 1D)"
        for v in "xy"
    }
    means = {f"mean_{v}": f"mean[{v}] / unit_{v}" for v in "xy"}
    offsets = {
        f"offset_{v}": f"mean_{v} - try_divide(sum(n * mean_{v}) {window}, sum(n) {window})"
        for v in "xy"
    }

    def comoment(v: str, w: str) -> Sql:
        return f"sum(n * (covariance[{v}][{w}] / unit_{v} / unit_{w} + offset_{v} * offset_{w}))"

    denominator = f"sqrt({comoment('x', 'x')}) * sqrt({comoment('y', 'y')})"
    correlation = (
        f"IF(col_a = col_b, 1D, try_divide({comoment('x', 'y')}, {denominator}))"
    )
    both_non_constant = all_of(f"min(low[{v}]) < max(high[{v}])" for v in "xy")
    measures = {"n": "sum(n)", "pearson_r": null_unless(both_non_constant, correlation)}
    return aggregate(
        reduce(derive, [scale_factors, means, offsets], moments_df), pair_keys, measures
    )
