"""Deterministic sampling that depends only on table contents, not partitioning or row order."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from voltscope.functions.hashing import exponential
from voltscope.functions.sql import Sql, quote_identifier, quote_identifiers, literal
from voltscope.operators.frames import aggregate, derive
from voltscope.operators.joins import join_lookup
from voltscope.operators.ordering import top_per_group

# The prefilter misses a row that belongs in the sample with probability exp(-SURETY), about 1e-13.
SURETY = 30


def sample_per_group(df: DataFrame, group: str, size: int, seed: int = 42) -> DataFrame:
    """Sample ``size`` rows per group uniformly without replacement, or all if it has fewer.

    Each row gets a random arrival time and the earliest are selected. Duplicates are sampled
    individually but stored as a count: the first of c copies arrives after an exponential wait
    time divided by c, the next after another divided by c - 1, and so on. Only rows whose first
    copy is among the earliest ``size`` are exploded back into individual copies.
    """
    columns = quote_identifiers(df.columns)

    def wait_time_expr(copy_index: str) -> str:
        return f"{exponential([f'bigint({copy_index})', *columns], seed)} / (_n_copies - {copy_index})"

    candidates = _possible_winners(
        df, group, size, exponential(["bigint(0)", *columns], seed)
    )
    copy_counts = aggregate(candidates, df.columns, {"_n_copies": "count(*)"})
    first_arrivals = derive(copy_counts, {"_arrival": wait_time_expr("0")})
    top_candidates = top_per_group(
        first_arrivals, [group], ["_arrival", *df.columns], size, output="_leader"
    )

    copies = derive(
        top_candidates, {"_copy": f"explode(sequence(0, least(_n_copies, {size}) - 1))"}
    )
    arrival_time = f"sum({wait_time_expr('_copy')}) OVER (PARTITION BY {quote_identifier(group)}, _leader ORDER BY _copy)"
    copy_arrivals = derive(copies, {"_arrival": arrival_time})
    sampled = top_per_group(
        copy_arrivals, [group], ["_arrival", "_leader"], size, output="_place"
    )
    return sampled.select(*columns)


def _possible_winners(
    df: DataFrame, group: str, size: int, first_wait: Sql
) -> DataFrame:
    """Prefilter to the sample candidates and all their duplicates, without shuffling the table.

    A group's row count gives a deadline by which ``size`` rows arrive with high probability. A row
    with wait time w needs at least w / deadline copies to meet it, so sampling each copy with
    probability ``SURETY * deadline / w`` is enough to find it. The number of candidates grows
    logarithmically with table size.
    """
    expected_arrivals = size + SURETY + math.sqrt(SURETY * (2 * size + SURETY))
    deadline = (
        f"ifnull(-ln(1 - {literal(expected_arrivals)} / count(*)), {literal(math.inf)})"
    )
    rows = derive(
        df, {"_group": f"struct({quote_identifier(group)})", "_wait": first_wait}
    )
    with_deadline = join_lookup(
        rows, aggregate(rows, ["_group"], {"_deadline": deadline}), "_group"
    )
    candidate_keys = (
        with_deadline.where(f"rand(0) * _wait < {SURETY} * _deadline")
        .select("_wait")
        .distinct()
    )
    return join_lookup(rows, candidate_keys, "_wait", "semi").select(
        *quote_identifiers(df.columns)
    )
