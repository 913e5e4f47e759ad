"""Steps that add model inputs to a table.

Vectors are arrays of doubles, which stay inside generated code and can be stored anywhere;
``pyspark.ml.functions.array_to_vector`` turns one into an MLlib vector.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from voltscope.functions import features
from voltscope.functions.missing import is_missing
from voltscope.functions.sql import Sql, all_of, array, literal
from voltscope.operators.frames import derive, get_fields


def log_feature(df: DataFrame, column: str, output: str) -> DataFrame:
    """Add ln(1 + x), which is null for x of -1 or less."""
    return derive(df, {output: features.log1p(column)})


def interaction_feature(df: DataFrame, a: str, b: str, output: str) -> DataFrame:
    """Add the product of two columns as a double."""
    return derive(df, {output: features.product(a, b)})


def month_feature(df: DataFrame, column: str, output: str) -> DataFrame:
    """Add the month of a date or timestamp.

    Other types are refused: a year read as seconds since 1970 would give one constant month.
    """
    (field,) = get_fields(df, [column])
    if not isinstance(field.dataType, (DateType, TimestampType, TimestampNTZType)):
        raise TypeError(
            f"{column} is of type {field.dataType.simpleString()} and has no month"
        )
    return derive(df, {output: features.month(column)})


def assemble_features(
    df: DataFrame, columns: Sequence[str], output: str = "features"
) -> DataFrame:
    """Add the columns as one vector, in order. A null or NaN input fails the job."""
    return _add_vector(df, columns, map(features.plain, columns), output)


def polynomial_features(
    df: DataFrame, columns: Sequence[str], degree: int = 2, output: str = "expanded"
) -> DataFrame:
    """Add all monomials up to ``degree`` as one vector. A null or NaN input fails the job."""
    return _add_vector(df, columns, features.monomials(columns, degree), output)


def _add_vector(
    df: DataFrame, inputs: Sequence[str], elements: Iterable[Sql], output: str
) -> DataFrame:
    complete = all_of(f"NOT {is_missing(field)}" for field in get_fields(df, inputs))
    complaint = literal(f"Missing value among the features {', '.join(inputs)}")
    return derive(
        df, {output: f"IF({complete}, {array(elements)}, raise_error({complaint}))"}
    )
