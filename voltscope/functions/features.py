"""Feature engineering expressions. All arithmetic uses doubles to avoid integer overflow."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from voltscope.functions.sql import Sql, as_double, quote_identifier


def plain(column: str) -> Sql:
    """Cast the column to double with no other transformation."""
    return as_double(quote_identifier(column))


def log1p(column: str) -> Sql:
    """Return ln(1 + x), or null for x <= -1."""
    return f"log1p({plain(column)})"


def product(*columns: str) -> Sql:
    """Multiply the columns together. Pass a column twice to square it."""
    return f"({' * '.join(plain(column) for column in columns)})"


def month(column: str) -> Sql:
    """Extract the month (1 to 12) from a date or timestamp."""
    return f"month({quote_identifier(column)})"


def monomials(columns: Sequence[str], degree: int) -> list[Sql]:
    """Return all polynomial terms up to ``degree``, excluding the constant term.

    The order matches MLlib's ``PolynomialExpansion``: two columns give a, a^2, b, ab, b^2.
    """
    terms = [
        indices[::-1]
        for n_factors in range(1, degree + 1)
        for indices in combinations_with_replacement(range(len(columns)), n_factors)
    ]
    return [product(*(columns[index] for index in term)) for term in sorted(terms)]
