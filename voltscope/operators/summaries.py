"""Grouped counts, means and rankings.

Rows are partially aggregated within each partition before any shuffle, so a hot key costs no more
than a rare one. Null keys form a group unless stated otherwise, and ties go to the smaller key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from voltscope.functions.sql import Sql, quote_identifier
from voltscope.operators.cleaning import drop_missing, fill_constant
from voltscope.operators.frames import aggregate, derive, other_columns
from voltscope.operators.ordering import descending, number_rows, sort_by, top_per_group
from voltscope.operators.projection import filter_not_null


def frequencies(
    df: DataFrame, keys: Sequence[str], weight: Sql | None = None
) -> DataFrame:
    """Return the row count ``n`` for each distinct key combination, unsorted.

    With a ``weight``, each row counts that many times.
    """
    return aggregate(df, keys, {"n": f"sum({weight})" if weight else "count(*)"})


def count_by(df: DataFrame, key: str) -> DataFrame:
    """Return the row count ``n`` per key, sorted by key."""
    return sort_by(frequencies(df, [key]), [key])


def cross_counts(df: DataFrame, row_key: str, column_key: str) -> DataFrame:
    """Return a long-format crosstab with ``n`` for each observed pair, sorted by both keys."""
    return sort_by(frequencies(df, [row_key, column_key]), [row_key, column_key])


def value_counts(df: DataFrame, column: str, weight: Sql | None = None) -> DataFrame:
    """Return the full frequency table, with ``place`` as the rank by descending count."""
    return number_rows(
        frequencies(df, [column], weight), [descending("n"), column], ties=False
    )


def top_k_by_count(df: DataFrame, column: str, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent values and their counts, most frequent first."""
    return sort_by(frequencies(df, [column]), [descending("n"), column]).limit(k)


def top_k_by_group(df: DataFrame, group: str, column: str, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent values per non-null group and their ``share`` of its rows."""
    counts = frequencies(filter_not_null(df, group), [group, column])
    top_values = top_per_group(counts, [group], [descending("n"), column], k)
    totals = aggregate(counts, [group], {"_total": "sum(n)"})
    return derive(top_values.join(totals, [group]), {"share": "n / _total"}).drop(
        "_total"
    )


def sum_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum every non-key column per group, preserving column names."""
    return aggregate(
        df,
        keys,
        {name: f"sum({quote_identifier(name)})" for name in other_columns(df, keys)},
    )


def mean_by(
    df: DataFrame, keys: Sequence[str], value: str, output: str = "mean"
) -> DataFrame:
    """Return the non-null count ``n`` and the mean of ``value`` per group."""
    return aggregate(
        df,
        keys,
        {
            "n": f"count({quote_identifier(value)})",
            output: f"avg({quote_identifier(value)})",
        },
    )


def mean_by_filled(
    df: DataFrame,
    key: str,
    value: str,
    default: str | int | float,
    output: str = "mean",
) -> DataFrame:
    """Fill missing keys with ``default``, then apply ``mean_by``."""
    return mean_by(fill_constant(df, {key: default}), [key], value, output)


def extremes_by_mean(
    df: DataFrame, key: str, value: str, k: int = 5, output: str = "mean"
) -> DataFrame:
    """Return the top and bottom ``k`` non-null groups by mean, labelled in ``side``.

    With fewer than ``2 * k`` groups, some appear as both 'highest' and 'lowest'.
    """
    means = mean_by(drop_missing(df, [key, value]), [key], value, output)
    highest = sort_by(means, [descending(output), key]).limit(k)
    lowest = sort_by(means, [output, descending(key)]).limit(k)
    extremes = highest.selectExpr("'highest' AS side", "*").union(
        lowest.selectExpr("'lowest'", "*")
    )
    return sort_by(extremes, ["side", descending(output), key])


def rank_by_mean(
    df: DataFrame, key: str, value: str, k: int = 5, output: str = "mean"
) -> DataFrame:
    """Return all non-null groups, with ``place`` as the rank by descending mean.

    ``in_highest`` flags the top ``k`` groups and ``in_lowest`` the bottom ``k``.
    """
    means = mean_by(drop_missing(df, [key, value]), [key], value, output)
    ranked = number_rows(
        means, [descending(output), key], total="_n_groups", ties=False
    )
    flags = {"in_highest": f"place <= {k}", "in_lowest": f"place > _n_groups - {k}"}
    return derive(ranked, flags).drop("_n_groups")
