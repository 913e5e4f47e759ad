"""Deduplication, duplicate counts and detection of keys with conflicting records.

Rows are duplicates if all their values match. Comparison is null-safe, and NaN equals NaN.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from voltscope.functions.hashing import fingerprint_columns
from voltscope.functions.sql import (
    Sql,
    alias_expressions,
    quote_identifier,
    quote_identifiers,
    null_unless,
)
from voltscope.functions.statistics import is_non_constant
from voltscope.functions.text import concat_matching_names
from voltscope.operators.frames import aggregate, derive, other_columns
from voltscope.operators.joins import join_lookup


def drop_duplicates(df: DataFrame) -> DataFrame:
    """Return the distinct rows. Each partition is deduplicated before the shuffle."""
    return df.distinct()


def fingerprint_rows(df: DataFrame, keep_columns: Sequence[str] = ()) -> DataFrame:
    """Replace all columns except ``keep_columns`` with a 128-bit fingerprint.

    This preserves row equality and greatly reduces the size of wide rows. The probability of any
    hash collision among a trillion distinct rows is about 1e-15.
    """
    return df.selectExpr(
        *quote_identifiers(keep_columns),
        *alias_expressions(fingerprint_columns(other_columns(df, keep_columns))),
    )


def count_copies(df: DataFrame, keep_columns: Sequence[str] = ()) -> DataFrame:
    """Return ``keep_columns`` and the occurrence count, ``n_copies``, for each distinct row.

    The other columns are reduced to a fingerprint before the shuffle.
    """
    hashed_df = fingerprint_rows(df, keep_columns)
    counts_df = aggregate(hashed_df, hashed_df.columns, {"n_copies": "count(*)"})
    return counts_df.select(*quote_identifiers(keep_columns), "n_copies")


def duplicate_measures(among: Sql = "true") -> dict[str, Sql]:
    """Build the ``duplicate_count`` aggregates for ``count_copies`` rows that match ``among``."""
    n_rows = f"ifnull(sum({null_unless(among, 'n_copies')}), 0)"
    n_distinct = f"count_if({among})"
    return {
        "n_rows": n_rows,
        "n_distinct": n_distinct,
        "n_duplicates": f"{n_rows} - {n_distinct}",
    }


def duplicate_count(df: DataFrame) -> DataFrame:
    """Return one row with ``n_rows``, ``n_distinct`` and their difference, ``n_duplicates``."""
    return aggregate(count_copies(df), [], duplicate_measures())


def find_conflicting_keys(df: DataFrame, key: str) -> DataFrame:
    """Find non-null keys with multiple distinct rows, and list the columns that differ.

    A first pass over fingerprints identifies the keys. Only their rows are then compared, using
    each column's min and max hash. This scales to any number of rows per key and avoids shuffling
    the compared strings.
    """
    count_measures = {"_n_rows": "sum(n_copies)", "_n_versions": "count(*)"}
    conflicts_df = aggregate(count_copies(df, [key]), [key], count_measures).where(
        "_n_versions > 1"
    )
    value_columns = other_columns(df, [key])
    hashed_df = derive(
        df, {name: f"xxhash64({quote_identifier(name)})" for name in value_columns}
    )
    measures = {
        "n_rows": "max(_n_rows)",
        "n_versions": "max(_n_versions)",
        "differing_columns": concat_matching_names(
            {name: is_non_constant(quote_identifier(name)) for name in value_columns}
        ),
    }
    return aggregate(join_lookup(hashed_df, conflicts_df, key), [key], measures)
