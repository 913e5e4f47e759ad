"""Table profiling. Each profile scans the table once, regardless of the number of columns."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType, StructField

from voltscope.functions.missing import (
    finite_or_null,
    is_missing,
    is_unknown,
    nan_to_null,
)
from voltscope.functions.sql import (
    Sql,
    alias_expressions,
    array,
    quote_identifier,
    literal,
    named_struct,
)
from voltscope.functions.statistics import mean, sample_std
from voltscope.functions.text import concat_matching_names
from voltscope.operators.frames import (
    aggregate,
    aggregate_to_rows,
    get_fields,
    stack_columns,
)
from voltscope.operators.ordering import SortKey, descending, sort_by, top_per_group
from voltscope.operators.projection import select_columns


def preview(
    df: DataFrame, n: int = 5, order: Sequence[SortKey] | None = None
) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order`` (default: all columns, left to right).

    If the first sort key is an integer column, such as an id, it is scanned on its own first. Its
    n-th value is then pushed down as a filter, so the full scan can skip most of a columnar table.
    """
    order = order or df.columns
    first_key = order[0]
    if isinstance(first_key, str) and isinstance(
        get_fields(df, [first_key])[0].dataType, IntegralType
    ):
        smallest_keys = sort_by(select_columns(df, [first_key]), [first_key]).limit(n)
        (upper_bound,) = smallest_keys.selectExpr(
            f"ifnull(max({quote_identifier(first_key)}), 0)"
        ).first()
        df = df.where(
            f"{quote_identifier(first_key)} IS NULL OR {quote_identifier(first_key)} <= {upper_bound}"
        )
    return sort_by(df, order).limit(n)


def row_count(df: DataFrame) -> DataFrame:
    """Return a single row with the row count as ``n_rows``."""
    return aggregate(df, [], {"n_rows": "count(*)"})


def schema_report(df: DataFrame) -> DataFrame:
    """Return each column's name, position, type and nullability without scanning ``df``."""
    rows = [
        _field_metadata(field, ordinal)
        for ordinal, field in enumerate(df.schema.fields, start=1)
    ]
    return _constant_rows(df, rows)


def table_profile(df: DataFrame) -> DataFrame:
    """Return the ``schema_report`` plus the row count and each column's missing value count."""
    rows = [
        {
            **_field_metadata(field, ordinal),
            "n_rows": "count(*)",
            "n_missing": f"count_if({is_missing(field)})",
        }
        for ordinal, field in enumerate(df.schema.fields, start=1)
    ]
    return aggregate_to_rows(df, rows)


def missing_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return ``n_rows`` and ``n_missing`` (null or NaN, not zero or empty string) per column."""
    profile = table_profile(select_columns(df, columns or df.columns))
    return profile.select("column_name", "n_rows", "n_missing")


def missing_patterns(df: DataFrame, placeholders: Collection[str] = ()) -> DataFrame:
    """Count the rows for each combination of columns that are missing together.

    Zero also counts as missing in the ``placeholders`` columns.
    """
    flags = {
        f"_unknown_{index}": is_unknown(field, placeholders)
        for index, field in enumerate(df.schema.fields)
    }
    patterns = aggregate(
        df.selectExpr(*alias_expressions(flags)), list(flags), {"n": "count(*)"}
    )
    return patterns.selectExpr(
        f"{concat_matching_names(dict(zip(df.columns, flags, strict=True)))} AS unknown_columns",
        f"{' + '.join(f'int({flag})' for flag in flags)} AS n_columns",
        "n",
    )


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return count, mean, sample standard deviation, min and max of each column's finite values."""
    finite = df.selectExpr(
        *alias_expressions(
            {name: finite_or_null(quote_identifier(name)) for name in columns}
        )
    )
    rows = [
        {
            "column_name": literal(name),
            "n": f"count({quote_identifier(name)})",
            "mean_value": mean(quote_identifier(name)),
            "std_dev": sample_std(quote_identifier(name)),
            "min_value": f"min({quote_identifier(name)})",
            "max_value": f"max({quote_identifier(name)})",
        }
        for name in columns
    ]
    return aggregate_to_rows(finite, rows)


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct value combinations of ``columns``, including nulls."""
    return select_columns(df, columns).distinct()


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact distinct count, counting null as a value."""
    rows = [
        {
            "column_name": literal(name),
            "n_distinct": f"count(DISTINCT {quote_identifier(name)}) + IF(any({quote_identifier(name)} IS NULL), 1, 0)",
        }
        for name in columns
    ]
    return aggregate_to_rows(df, rows)


def most_frequent(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's mode as ``top_value`` with its count ``n``, ignoring missing values.

    Ties go to the smallest value, and a column without values returns null and 0. The columns
    must have the same type.
    """
    values = stack_columns(
        df, {f.name: nan_to_null(f) for f in get_fields(df, columns)}
    )
    counts = aggregate(
        values.where("value IS NOT NULL"), values.columns, {"n": "count(*)"}
    )
    fallback_rows = [
        {"column_name": literal(field.name), "value": "NULL", "n": "0L"}
        for field in get_fields(df, columns)
    ]
    candidates = counts.unionByName(_constant_rows(df, fallback_rows))
    modes = top_per_group(candidates, ["column_name"], [descending("n"), "value"], k=1)
    return modes.selectExpr("column_name", "value AS top_value", "n")


def _field_metadata(field: StructField, ordinal: int) -> dict[str, Sql]:
    return {
        "column_name": literal(field.name),
        "ordinal": literal(ordinal),
        "data_type": literal(field.dataType.simpleString()),
        "is_nullable": literal(field.nullable),
    }


def _constant_rows(df: DataFrame, rows: Sequence[dict[str, Sql]]) -> DataFrame:
    return df.sparkSession.sql(
        f"SELECT inline({array(named_struct(row) for row in rows)})"
    )
