"""Tests for source mixing: hand-computed targets, exact quotas and partitioning invariance."""

from __future__ import annotations

from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from tests.comparison import assert_rows_equal, collect_column
from tests.llm import made_up
from tests.llm.made_up import split_on_whitespace
from voltscope.llm import mixing, queries
from voltscope.llm.mixing import compute_capped_targets, mix_sources, plan_mixture
from voltscope.llm.splitting_tree import SplittingTree, permute_indices


def test_redistributes_excess_until_no_source_exceeds_cap():
    sizes = {"a": 10, "b": 100, "c": 890, "unnamed": 0}

    targets = compute_capped_targets(
        sizes, {"a": 5, "b": 2, "c": 1}, Fraction(1), Fraction(3)
    )

    assert targets == {"a": 30, "b": 300, "c": 670, "unnamed": 0}


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_permutations_are_bijective_and_differ_by_key(size):
    first, second = (
        permute_indices(
            np.arange(size), np.full(size, size), np.full(size, key), seed=1
        ).tolist()
        for key in (0, 1)
    )

    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 16 or sorted(first) != first != second


def test_shards_sample_exact_quotas_of_disjoint_blocks():
    tree = SplittingTree(
        np.array([10, 100, 5, 7]), np.array([25, 40, 0, 7]), n_shards=7, seed=3
    )

    shards = [list(zip(*tree.blocks_of(shard))) for shard in range(7)]

    expected = [
        (s, *divmod(i, tree.n_blocks[s]))
        for s in range(4)
        for i in range(tree.quotas[s])
    ]
    assert sorted(block for shard in shards for block in shard) == expected
    assert {len(shard) for shard in shards} == {10, 11}


def test_shard_variance_matches_random_sampling():
    tree = SplittingTree(
        np.array([1, 1]), np.array([30_000, 70_000]), n_shards=1000, seed=0
    )

    sample_counts = [tree.share_of(shard)[1][0] for shard in range(1000)]

    assert np.var(sample_counts) == pytest.approx(100 * 0.3 * 0.7, rel=0.15)


def test_mix_meets_targets_and_interleaves_sources_for_any_partitioning(
    spark, many_partitions
):
    docs = spark.range(6000).selectExpr(
        "id AS doc_id",
        "IF(id % 4 = 0, 'small', 'large') AS source",
        "1 + id % 97 AS size",
    )

    def mix(df):
        return plan_mixture(df, {"small": 3, "large": 2}, docs_per_block=4).draw(
            df, 100
        )

    rows = mix(docs).collect()
    assert_rows_equal(mix(docs.repartition(3)), rows)
    assert collect_column(mix(docs).select("doc_id"), "doc_id") == [
        row.doc_id for row in rows
    ]
    word_counts, shards = Counter(), defaultdict(list)
    for row in rows:
        word_counts[row.source] += row.size
        shards[row.shard].append(row)
    total = sum(1 + i % 97 for i in range(6000))
    assert word_counts == pytest.approx(
        {"small": 0.6 * total, "large": 0.4 * total}, abs=49
    )
    assert (
        len({(row.doc_id, row.epoch) for row in rows}) == len(rows) and len(shards) > 10
    )
    for shard in shards.values():
        assert [row.position for row in shard] == list(range(len(shard)))
        assert 0.4 < np.mean([row.source == "small" for row in shard]) < 0.8


def test_block_size_grows_to_stay_under_max_blocks(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_BLOCKS", 40)
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", "string(id % 2) AS source", "1L AS size"
    )

    mixture = plan_mixture(docs, [4, 1])

    assert sum(quota.n_draws for quota in mixture.quotas) < 40
    assert_rows_equal(
        mixture.draw(docs).groupBy("source").count(), [("0", 2400), ("1", 600)]
    )


def test_handles_edge_case_rows(odd_docs, no_docs):
    mixed = mix_sources(odd_docs, [5, 2, 1])

    counts = Counter(row.doc_id for row in mixed.collect())
    capped_ids = (made_up.NULL_TEXT, made_up.EMPTY, made_up.COPY, made_up.PLAIN, None)
    assert counts == {
        **dict.fromkeys(capped_ids, 3),
        made_up.REPEATED: 6,
        made_up.VERY_LONG: 1,
    }
    assert sorted(mixed.columns) == sorted([*odd_docs.columns, "epoch"])
    assert mixed.first()["key"] == "key"
    assert mix_sources(no_docs, [1]).count() == 0


def test_job_samples_whole_documents_to_meet_source_targets(
    spark, medium_data, documents
):
    rows = queries.source_mix(spark, medium_data).collect()

    sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        assert row.size == len(split_on_whitespace(documents[row.doc_id]["text"]))
        assert row.taken in (0, row.size, 2 * row.size, 3 * row.size)
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(sizes))}
    targets = compute_capped_targets(sizes, weights, Fraction(1), Fraction(3))
    assert len(rows) == len(documents)
    assert all(row.source_size == sizes[row.source] for row in rows)
    assert all(row.target == float(targets[row.source]) for row in rows)
    assert all(
        abs(sampled_sizes[source] / targets[source] - 1) < 0.03 for source in sizes
    )
