"""Filling gaps with the commonest value. Missing values never win, and ties go to the smallest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltscope.functions.missing import nan_to_null
from voltscope.functions.sql import quote_identifier, quote_identifiers, literal
from voltscope.operators.cleaning import drop_missing
from voltscope.operators.frames import aggregate, derive, get_fields
from voltscope.operators.joins import join_lookup
from voltscope.operators.ordering import descending, sort_by, top_per_group
from voltscope.operators.projection import filter_not_null
from voltscope.runtime import materialize


def impute_mode(df: DataFrame, column: str) -> DataFrame:
    """Impute missing values with the column's mode, or null if all values are missing."""
    (field,) = get_fields(df, [column])
    counts_df = aggregate(drop_missing(df, [column]), [column], {"_n": "count(*)"})
    imputed_value = F.coalesce(
        F.expr(nan_to_null(field)), _mode_subquery(counts_df, column)
    )
    return df.withColumn(field.name, imputed_value)


def impute_mode_by_group(
    df: DataFrame, column: str, group: str, source: str
) -> DataFrame:
    """Impute missing values with the group's mode, falling back to the global mode.

    The added ``source`` column records each value's origin: 'given', the name of the
    group column, 'overall', or 'none' if no mode was available.
    """
    (field,) = get_fields(df, [column])
    counts_df = materialize(
        aggregate(drop_missing(df, [column]), [group, column], {"_n": "count(*)"})
    )
    group_modes_df = top_per_group(
        filter_not_null(counts_df, group),
        [group],
        [descending("_n"), column],
        k=1,
        output="_place",
    ).selectExpr(quote_identifier(group), f"{quote_identifier(column)} AS _of_group")
    global_mode = _mode_subquery(
        aggregate(counts_df, [column], {"_n": "sum(_n)"}), column
    )

    joined_df = join_lookup(df, group_modes_df, group, "left").withColumn(
        "_overall", global_mode
    )
    candidates = [
        ("given", nan_to_null(field)),
        (group, "_of_group"),
        ("overall", "_overall"),
    ]
    cases = " ".join(
        f"WHEN {value} IS NOT NULL THEN {literal(name)}" for name, value in candidates
    )
    output_exprs = {
        field.name: f"coalesce({', '.join(value for _, value in candidates)})",
        source: f"CASE {cases} ELSE 'none' END",
    }
    return derive(joined_df, output_exprs).select(
        *quote_identifiers([*df.columns, source])
    )


def _mode_subquery(counts: DataFrame, column: str) -> Column:
    return (
        sort_by(counts, [descending("_n"), column])
        .limit(1)
        .select(quote_identifier(column))
        .scalar()
    )
