"""Joins between a large table and a lookup table with one row per join key."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DatetimeType, NumericType

from voltscope.functions.sql import Sql, quote_identifier, quote_identifiers
from voltscope.operators.frames import derive
from voltscope.operators.sketches import approx_frequent_values
from voltscope.runtime import materialize, get_shuffle_partitions

BROADCAST_LIMIT_BYTES = 64 * 2**20
# Memory per broadcast row, excluding string data: hash table overhead plus a fixed size per column.
ROW_OVERHEAD_BYTES = 32
COLUMN_BYTES = 8
# Keys with at least this fraction of the large table's rows are salted across all join tasks.
HOT_KEY_SHARE = 0.005


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Join ``df`` with ``lookup_df`` on ``key``, handling large lookups and skewed join keys.

    The lookup is materialized once to estimate its size. Up to ``broadcast_limit`` bytes, it is
    broadcast to avoid shuffling ``df``. Larger lookups use a shuffle join with salted hot keys.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"A lookup join is inner, left, semi or anti, not {how!r}")
    materialized_df = lookup_df if lookup_df.is_cached else materialize(lookup_df)
    if _size_in_bytes(materialized_df) <= broadcast_limit:
        return df.join(F.broadcast(materialized_df), [key], how)
    return _salted_join(df, materialized_df, key, how)


def transform_distinct_values(
    df: DataFrame, columns: Sequence[str], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Add the columns that an expensive ``transform`` derives from low-cardinality ``columns``.

    The transform runs on distinct value combinations, and its results are joined back to ``df``.
    """
    join_key = {"_inputs": f"struct({', '.join(quote_identifiers(columns))})"}
    lookup_df = derive(
        transform(df.select(*quote_identifiers(columns)).distinct()), join_key
    ).drop(*columns)
    return join_lookup(derive(df, join_key), lookup_df, "_inputs").drop("_inputs")


def _size_in_bytes(df: DataFrame) -> int:
    size_exprs = [str(ROW_OVERHEAD_BYTES + COLUMN_BYTES * len(df.columns))] + [
        f"ifnull(octet_length(CAST({quote_identifier(field.name)} AS STRING)), 0)"
        for field in df.schema.fields
        if not isinstance(field.dataType, (NumericType, DatetimeType, BooleanType))
    ]
    return df.selectExpr(f"ifnull(sum({' + '.join(size_exprs)}), 0)").first()[0]


def _salted_join(df: DataFrame, lookup_df: DataFrame, key: str, how: str) -> DataFrame:
    """Join with salted hot keys, replicating the lookup rows for those keys only."""
    n_salts = get_shuffle_partitions(df.sparkSession)
    is_hot = is_hot_key(df, key)
    salted_df = derive(
        df, {"_salt": f"IF({is_hot}, pmod(spark_partition_id(), {n_salts}), 0)"}
    )
    replicated_df = derive(
        lookup_df, {"_salt": f"explode(sequence(0, IF({is_hot}, {n_salts - 1}, 0)))"}
    )
    return salted_df.join(replicated_df.hint("merge"), [key, "_salt"], how).drop(
        "_salt"
    )


def is_hot_key(df: DataFrame, key: str) -> Sql:
    """Build a predicate that matches keys whose share of the rows reaches ``HOT_KEY_SHARE``.

    There are at most a few hundred such keys, possibly including null.
    """
    key_hash = f"xxhash64({quote_identifier(key)})"
    hot_keys_df = approx_frequent_values(
        df.selectExpr(f"{key_hash} AS hash"), "hash", HOT_KEY_SHARE
    )
    hashes = [f"{row['hash']}L" for row in hot_keys_df.collect()]
    return f"{key_hash} IN ({', '.join(hashes)})" if hashes else "false"
