"""Expressions that split strings and parse numbers and dates without failing on bad input.

Spark's casts are too lenient for ingestion: they parse '12D' as twelve and '2020' as a date.
Each parser here validates the format first and returns null for malformed input.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql.types import DataType, DateType, DoubleType, IntegralType, StringType

from voltscope.functions.sql import Sql, literal, null_unless

# Accepted formats. Possessive quantifiers keep matching linear in the length of the input.
INTEGER_PATTERN = r"[+-]?[0-9]++"
NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def full_match(text: Sql, pattern: str) -> Sql:
    """Check whether the entire string matches the regular expression."""
    anchored = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored)})"


def split_part(text: Sql, index: int, separator: str = ",") -> Sql:
    """Split on a literal separator and return the part at zero-based ``index``; null if absent."""
    pattern = "".join(char if char.isalnum() else "\\" + char for char in separator)
    return f"get(split({text}, {literal(pattern)}), {index})"


def concat_matching_names(conditions: Mapping[str, Sql]) -> Sql:
    """Return the comma-separated names whose condition is true, in the given order."""
    names = (
        null_unless(condition, literal(name)) for name, condition in conditions.items()
    )
    return f"concat_ws(',', {', '.join(names)})"


def parse_number(text: Sql) -> Sql:
    """Parse a finite double from decimal or scientific notation, such as ' +215 ' or '4.15E4'."""
    value = f"try_cast({text} AS DOUBLE)"
    return null_unless(
        f"{_matches_with_padding(text, NUMBER_PATTERN)} AND abs({value}) < double('inf')",
        value,
    )


def parse_as(text: Sql, data_type: DataType) -> Sql:
    """Parse a string as ``data_type``. Double columns also accept 'NaN'."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, DoubleType):
        return f"IF(trim({text}) = 'NaN', double('NaN'), {parse_number(text)})"
    if isinstance(data_type, (IntegralType, DateType)):
        pattern = DATE_PATTERN if isinstance(data_type, DateType) else INTEGER_PATTERN
        return null_unless(
            _matches_with_padding(text, pattern),
            f"try_cast({text} AS {data_type.simpleString()})",
        )
    raise TypeError(f"Cannot read text as {data_type.simpleString()}")


def _matches_with_padding(text: Sql, pattern: str) -> Sql:
    return full_match(text, f" *+{pattern} *+")
