"""Counts per calendar month, with missing months zero-filled.

Rows with a null date are skipped. Months are labelled by their last day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from voltscope.functions.sql import quote_identifier, quote_identifiers
from voltscope.operators.frames import aggregate, derive
from voltscope.operators.projection import filter_not_null
from voltscope.operators.summaries import frequencies
from voltscope.runtime import materialize


def monthly_trend(df: DataFrame, date_column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the row count ``n`` for every ``month_end`` in the table's date range.

    With ``by``, every group covers that full range.
    """
    months = filter_not_null(df, date_column).selectExpr(
        *quote_identifiers(by),
        f"last_day({quote_identifier(date_column)}) AS month_end",
    )
    counts = materialize(frequencies(months, months.columns))
    return aggregate(
        counts.unionByName(_zero_counts(counts, by)), months.columns, {"n": "sum(n)"}
    )


def cumulative_trend(df: DataFrame, date_column: str, by: Sequence[str]) -> DataFrame:
    """Add a per-group ``running_total`` to ``monthly_trend``. Each window has one row per month."""
    window = f"PARTITION BY {', '.join(quote_identifiers(by))} ORDER BY month_end"
    return derive(
        monthly_trend(df, date_column, by), {"running_total": f"sum(n) OVER ({window})"}
    )


def _zero_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return a zero count for every group and month in the date range of ``counts``."""
    date_range = aggregate(
        counts, [], {"first": "min(month_end)", "last": "max(month_end)"}
    )
    month_offsets = "sequence(0, int(months_between(last, first)))"
    months = f"transform({month_offsets}, step -> last_day(add_months(first, step)))"
    calendar = date_range.selectExpr(f"{months} AS _months")
    if by:
        calendar = (
            counts.select(*quote_identifiers(by))
            .distinct()
            .withColumn("_months", calendar.scalar())
        )
    return calendar.selectExpr(
        *quote_identifiers(by), "explode(_months) AS month_end", "0L AS n"
    )
