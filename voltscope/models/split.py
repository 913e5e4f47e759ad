"""Deterministic train/test splits."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from voltscope.functions.hashing import DRAW_LIMIT, draw
from voltscope.functions.sql import Sql, quote_identifier, quote_identifiers, literal
from voltscope.operators.frames import aggregate, derive
from voltscope.runtime import materialize

DRAW = "_draw"


@dataclass(frozen=True)
class Split:
    """A DataFrame with a hash column, ``DRAW``, that determines each row's split and fold."""

    rows: DataFrame
    train_share: float

    @property
    def is_test(self) -> Sql:
        """A predicate that is true for test rows."""
        return f"({DRAW} / {DRAW_LIMIT} >= {literal(self.train_share)})"

    @property
    def train(self) -> DataFrame:
        """The training set, used for fitting and tuning."""
        return self.rows.where(f"NOT {self.is_test}")

    @property
    def test(self) -> DataFrame:
        """The held-out test set."""
        return self.rows.where(self.is_test)

    @property
    def size_measures(self) -> dict[str, Sql]:
        """Aggregate expressions for ``n_train`` and ``n_test``."""
        return {
            "n_train": f"count_if(NOT {self.is_test})",
            "n_test": f"count_if({self.is_test})",
        }

    @cached_property
    def sizes(self) -> tuple[int, int]:
        """The training and test row counts."""
        return tuple(aggregate(self.rows, [], self.size_measures).first())

    def fold(self, n_folds: int) -> Sql:
        """Return an expression for the zero-based fold index. Rows that share a key share a fold."""
        if n_folds < 2:
            raise ValueError("Cross-validation needs at least two folds")
        return f"int({DRAW} % {n_folds})"

    def labelled(self, output_col: str = "split_name") -> DataFrame:
        """Return all rows with ``output_col`` set to 'train' or 'test'."""
        return derive(
            self.rows, {output_col: f"IF({self.is_test}, 'test', 'train')"}
        ).drop(DRAW)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Split:
        """Apply a function that filters rows or adds columns, preserving the split assignment."""
        return Split(func(self.rows), self.train_share)

    def materialized(self) -> Split:
        """Materialize the split for jobs that scan it several times."""
        return self.transform(materialize)


def train_test_split(
    df: DataFrame, key: str | None = None, train_share: float = 0.8, seed: int = 42
) -> Split:
    """Split rows by a hash of ``key``, or of the whole row if there is no key.

    Rows with the same key go to the same set. Unlike with ``randomSplit``, adding, removing or
    repartitioning other rows never changes their assignment.
    """
    split_key = (
        quote_identifier(key)
        if key
        else f"xxhash64({', '.join(quote_identifiers(df.columns))})"
    )
    return Split(derive(df, {DRAW: draw(split_key, seed)}), float(train_share))
