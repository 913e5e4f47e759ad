"""Tests for ranking and joins on skewed data across many partitions."""

from __future__ import annotations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal, collect_column
from voltscope.operators.joins import join_lookup, transform_distinct_values
from voltscope.operators.ordering import (
    descending,
    number_rows,
    top_per_group,
    value_frequencies,
)

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where 50% of keys are 0, 10% are null and the rest are unique."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 10 <> 1 THEN id END AS key"
    return spark.range(0, 8000, 1, 16).selectExpr(key_expr, "id")


def largest_partition_share(df) -> float:
    sizes = collect_column(df.groupBy(F.spark_partition_id()).count(), "count")
    return max(sizes) / sum(sizes)


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


@given(
    st.lists(st.tuples(st.none() | st.integers(0, 3), st.none() | st.integers(-9, 9)))
)
def test_row_numbers_match_local_sort(table, rows):
    numbered_df = number_rows(
        table(rows, "a int, b int"), ["a", descending("b")], total="total"
    )

    ordered = sorted(
        rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is None, -(r[1] or 0))
    )
    assert_rows_equal(
        numbered_df,
        [(*row, rank, len(rows)) for rank, row in enumerate(ordered, start=1)],
    )


def test_row_numbering_spreads_ties_across_partitions(skewed, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "true")

    numbered_df = number_rows(skewed.select("key"), ["key"])

    assert sorted(collect_column(numbered_df, "place")) == list(range(1, 8001))
    assert sorted(collect_column(numbered_df.where("key = 0"), "place")) == list(
        range(801, 4801)
    )
    assert largest_partition_share(numbered_df) < 0.25


def test_value_frequencies_spreads_hot_key_across_partitions(skewed):
    assert largest_partition_share(value_frequencies(skewed, "key", "id")) < 0.25


@pytest.mark.parametrize("k", [3, 1500])
def test_top_per_group_returns_top_k_for_hot_key(skewed, k):
    top_df = top_per_group(skewed, ["key"], [descending("id")], k).where("key = 0")

    assert_rows_equal(top_df, [(0, 8000 - 2 * rank, rank) for rank in range(1, k + 1)])


def test_top_per_group_applies_partial_limit_before_shuffle(skewed, capsys):
    assert "Partial" in get_query_plan(
        top_per_group(skewed, ["key"], ["id"], 3), capsys
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("broadcast_limit", [0, 10**9])
def test_join_lookup_matches_plain_join(spark, skewed, how, broadcast_limit):
    lookup_df = spark.range(0, 4000, 3).selectExpr("id AS key", "string(id) AS name")

    joined_df = join_lookup(skewed, lookup_df, "key", how, broadcast_limit)

    assert_rows_equal(joined_df, skewed.join(lookup_df, "key", how).collect())


def test_lookup_with_few_but_large_rows_is_not_broadcast(spark, skewed, capsys):
    def build_join(text_length):
        lookup_df = spark.range(5).selectExpr(
            "id AS key", f"repeat('x', {text_length}) AS text"
        )
        return join_lookup(skewed, lookup_df, "key", broadcast_limit=10_000)

    assert "BroadcastHashJoin" in get_query_plan(build_join(10), capsys)
    assert "Broadcast" not in get_query_plan(build_join(10_000), capsys)


def test_hot_key_is_salted_when_lookup_is_too_large_to_broadcast(spark, skewed):
    lookup_df = spark.range(8000).toDF("key")

    assert (
        largest_partition_share(join_lookup(skewed, lookup_df, "key", "left", 0)) < 0.3
    )


def test_join_lookup_rejects_join_types_incompatible_with_salting(skewed):
    with pytest.raises(ValueError, match="full"):
        join_lookup(skewed, skewed, "key", "full")


def test_transform_distinct_values_matches_row_by_row_transform(table):
    input_df = table(
        [(1, 2.0, 1), (1, 2.0, 2), (None, 3.0, 3), (1, None, 4)],
        "a int, b double, i int",
    )

    def add_sum(df):
        return df.withColumn("c", F.expr("ifnull(a, 0) + ifnull(b, 0)"))

    assert_rows_equal(
        transform_distinct_values(input_df, ["a", "b"], add_sum),
        add_sum(input_df).collect(),
    )
