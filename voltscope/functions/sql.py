"""Helpers for quoting and composing SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

Sql = str


def quote_identifier(name: str) -> Sql:
    """Quote a column name, which may contain spaces, dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[Sql]:
    """Quote each column name."""
    return [quote_identifier(name) for name in names]


def unquoted(identifier: Sql) -> str:
    """Return the original name of an identifier quoted by ``quote_identifier``."""
    return identifier[1:-1].replace("``", "`")


def literal(value: str | int | float) -> Sql:
    """Format a SQL literal, preserving float precision and preventing ``${...}`` substitution."""
    if isinstance(value, str):
        escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        return f"'{escaped}'"
    if isinstance(value, float):
        return f"CAST('{float(value)!r}' AS DOUBLE)"
    return str(value)


def as_double(value: Sql) -> Sql:
    """Cast a numeric value to double, so arithmetic on it cannot raise an overflow error."""
    return f"CAST({value} AS DOUBLE)"


def all_of(conditions: Iterable[Sql]) -> Sql:
    """Combine the conditions with AND, or return ``true`` if there are none."""
    return " AND ".join(f"({condition})" for condition in conditions) or "true"


def null_unless(condition: Sql, value: Sql) -> Sql:
    """Return ``value`` where the condition is true, and null otherwise."""
    return f"IF({condition}, {value}, NULL)"


def array(items: Iterable[Sql]) -> Sql:
    """Build an array from the given expressions, in order."""
    return f"array({', '.join(items)})"


def named_struct(fields: Mapping[str, Sql]) -> Sql:
    """Build a struct with the given named fields."""
    pairs = (f"{literal(name)}, {value}" for name, value in fields.items())
    return f"named_struct({', '.join(pairs)})"


def alias_expressions(columns: Mapping[str, Sql]) -> list[Sql]:
    """Return ``expression AS name`` for each entry, for use with ``selectExpr``."""
    return [f"{value} AS {quote_identifier(name)}" for name, value in columns.items()]
