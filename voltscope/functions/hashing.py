"""Hash expressions for deterministic pseudo-random numbers and row fingerprints.

They depend only on a row's values, so results are stable across task retries and
repartitioning.
"""

from __future__ import annotations

from collections.abc import Iterable

from voltscope.functions.sql import Sql, quote_identifiers, literal

DRAW_LIMIT = 2**32


def draw(key: Sql, seed: int) -> Sql:
    """Hash ``key`` to an integer in ``[0, DRAW_LIMIT)``.

    Uses the first eight hex digits of MD5('<seed>:<key>'). MD5 is widely available, so other
    tools can reproduce a split based on it. A null key is hashed as an empty string.
    """
    digest = f"md5(concat({literal(f'{seed}:')}, ifnull(CAST({key} AS STRING), '')))"
    return f"CAST(conv(substr({digest}, 1, 8), 16, 10) AS BIGINT)"


def exponential(values: Iterable[Sql], seed: int) -> Sql:
    """Hash ``values`` to a pseudo-random, exponentially distributed number with mean 1."""
    bits = f"shiftrightunsigned(xxhash64({seed}, {', '.join(values)}), 12)"
    return f"-ln(({bits} + 0.5D) / {2**52})"


def fingerprint_columns(columns: Iterable[str]) -> dict[str, Sql]:
    """Return two named expressions that together form a 128-bit hash of ``columns``.

    ``xxhash64`` skips nulls, so each value is followed by its null flag; otherwise
    ``(null, 'a')`` and ``('a', null)`` would collide.
    """
    hash_args = "".join(
        f", {column}, {column} IS NULL" for column in quote_identifiers(columns)
    )
    return {f"_fingerprint_{seed}": f"xxhash64({seed}{hash_args})" for seed in (1, 2)}
