"""Distributed sorting, row numbering and ranking that avoid single-task bottlenecks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltscope.functions.sql import Sql, array, quote_identifier, quote_identifiers
from voltscope.operators.frames import aggregate, derive
from voltscope.runtime import materialize, get_shuffle_partitions

SortKey = str | Column


def sort_by(df: DataFrame, order: Sequence[SortKey]) -> DataFrame:
    """Sort globally. Keys given by name sort ascending, nulls first; see also ``descending``."""
    return df.orderBy(*_sort_keys(order))


def descending(column: str) -> Column:
    """Return a descending sort key with nulls last."""
    return F.desc(quote_identifier(column))


def number_rows(
    df: DataFrame,
    order: Sequence[SortKey],
    output: str = "place",
    total: str | None = None,
    ties: bool = True,
) -> DataFrame:
    """Assign global row numbers from 1 in the given order. Tied rows get consecutive numbers.

    Rows are sorted into range partitions, each offset by the row count of the preceding ones.
    Only one row per partition is collected. ``total`` names an extra column for the row count.
    Pass ``ties=False`` if the sort keys are unique, so that small tables can use fewer partitions.
    """
    sorted_df = _materialize_range_partitions(
        _salted_sort(df, order) if ties else sort_by(df, order)
    )
    stats_df = aggregate(
        sorted_df, ["_slice"], {"first": "min(_serial)", "n_rows": "count(*)"}
    )
    offsets: dict[int, int] = {}
    running_count = 0
    for partition_id, first_row_id, n_rows in sorted(stats_df.collect()):
        offsets[partition_id] = running_count + 1 - first_row_id
        running_count += n_rows
    partition_ids = range(max(offsets, default=0) + 1)
    offsets_expr = array(
        f"{offsets.get(partition_id, 0)}L" for partition_id in partition_ids
    )
    output_exprs = {output: f"_serial + {offsets_expr}[_slice]"}
    if total:
        output_exprs[total] = f"{running_count}L"
    return derive(sorted_df, output_exprs).drop("_slice", "_serial")


def top_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[SortKey],
    k: int,
    output: str = "place",
) -> DataFrame:
    """Return the top ``k`` rows of each group in the given order, numbered from 1.

    Each input partition emits at most ``k`` rows per group, regardless of group size. Spark's
    window group limit optimization handles this for ``k`` up to a configured threshold; above it,
    an explicit per-partition limit is applied first.
    """

    def select_top_k(input_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*quote_identifiers(group_keys)).orderBy(
            *_sort_keys(order)
        )
        return input_df.withColumn(output, F.row_number().over(window)).where(
            f"{quote_identifier(output)} <= {k}"
        )

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = select_top_k(_with_source_partition_id(df), [*by, "_origin"]).drop(
            "_origin", output
        )
    return select_top_k(df, by)


def value_frequencies(
    df: DataFrame, key: str, value: str, weight: Sql = "1"
) -> DataFrame:
    """Count each value per key, and materialize the counts in sorted range partitions.

    Returns ``(_key, _value, _n, _slice, _serial)``, where ``_slice`` is the partition ID and
    ``_serial`` is consecutive within a partition. A key with many distinct values can span
    multiple partitions. Counts are weighted by ``weight``.
    """
    pairs_df = df.selectExpr(
        f"{quote_identifier(key)} AS _key",
        f"{quote_identifier(value)} AS _value",
        f"{weight} AS _n",
    )
    counts_df = aggregate(pairs_df, ["_key", "_value"], {"_n": "sum(_n)"})
    return _materialize_range_partitions(sort_by(counts_df, ["_key", "_value"]))


def with_cumulative_counts(frequencies_df: DataFrame) -> DataFrame:
    """Add per-key cumulative counts to the output of ``value_frequencies``.

    ``_below`` counts the key's rows with a smaller value and ``_total`` is the key's row count.
    Each window holds at most one range partition, or one row per range partition.
    """
    offsets_df = aggregate(
        frequencies_df, ["_key", "_slice"], {"_n": "sum(_n)"}
    ).selectExpr(
        "_key",
        "_slice",
        "sum(_n) OVER (PARTITION BY _key ORDER BY _slice) - _n AS _earlier",
        "sum(_n) OVER (PARTITION BY _key) AS _total",
    )
    local_prefix_sum = "sum(_n) OVER (PARTITION BY _key, _slice ORDER BY _serial) - _n"
    joined_df = frequencies_df.join(offsets_df, ["_key", "_slice"])
    return derive(joined_df, {"_below": f"_earlier + {local_prefix_sum}"}).drop(
        "_earlier"
    )


def _salted_sort(df: DataFrame, order: Sequence[SortKey]) -> DataFrame:
    """Sort with the source partition ID as a tiebreaker, to distribute tied rows across tasks.

    The partition count is fixed. Otherwise Spark would coalesce partitions by size, and identical
    rows compress so well that they would all end up in a single task again.
    """
    keys = _sort_keys([*order, "_origin"])
    partitioned_df = _with_source_partition_id(df).repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *keys
    )
    return partitioned_df.sortWithinPartitions(*keys).drop("_origin")


def _materialize_range_partitions(sorted_df: DataFrame) -> DataFrame:
    """Materialize sorted rows with their range partition ID and a monotonically increasing row ID.

    Range boundaries are sampled, so materializing keeps them consistent for downstream consumers.
    """
    id_exprs = {
        "_slice": "spark_partition_id()",
        "_serial": "monotonically_increasing_id()",
    }
    return materialize(derive(sorted_df, id_exprs))


def _with_source_partition_id(df: DataFrame) -> DataFrame:
    return derive(df, {"_origin": "spark_partition_id()"})


def _sort_keys(order: Sequence[SortKey]) -> list[SortKey]:
    return [quote_identifier(key) if isinstance(key, str) else key for key in order]
