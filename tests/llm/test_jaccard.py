"""Tests for the Jaccard similarity join against brute-force comparison of shingle sets."""

from __future__ import annotations

import random
import string
from fractions import Fraction
from itertools import batched, combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_rows_equal
from tests.llm import made_up
from tests.llm.made_up import DOCUMENTS_SCHEMA, prose, split_on_whitespace
from voltscope.llm import jaccard, neighbourhoods, queries, shingles
from voltscope.llm.components import connected_components, reduce_to_star_edges
from voltscope.llm.jaccard import (
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)
from voltscope.llm.shingles import Similarity

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
STRICT_SIMILARITY = Similarity(4, Fraction(85, 100))


def shingle_set(text, n):
    words = split_on_whitespace(text.translate(ASCII_LOWER))
    return frozenset(
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1)) if words
    )


def brute_force_similar_pairs(sets, similarity):
    for (a, set_a), (b, set_b) in combinations(sorted(sets.items()), 2):
        min_size, max_size = sorted([len(set_a), len(set_b)])
        if min_size and min_size >= similarity.threshold * max_size:
            score = Fraction(
                len(set_a & set_b), min_size + max_size - len(set_a & set_b)
            )
            if score >= similarity.threshold:
                yield a, b, float(score)


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b, *_ in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def brute_force_groups(rows, similarity):
    sets = {doc_id: shingle_set(text, similarity.words) for doc_id, text in rows}
    component_ids = reference_components(
        sets, brute_force_similar_pairs(sets, similarity)
    )
    min_id_by_set = {
        sets[doc_id]: doc_id for doc_id in sorted(sets, reverse=True) if sets[doc_id]
    }
    return [
        (i, len(s), component_ids[i], min_id_by_set.get(s, i)) for i, s in sets.items()
    ]


def make_near_duplicates(seed, n_words, n_copies, max_edits):
    """Yield edited copies of one text, many just above or below the similarity threshold."""
    rng = random.Random(seed)
    for _ in range(n_copies):
        words = prose(seed, n_words).split()[
            : n_words - rng.randrange(n_words // 5 + 1)
        ]
        for _ in range(rng.randint(0, max_edits)):
            words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
        yield " ".join(words)


@pytest.fixture(scope="module")
def families():
    """Return near-duplicate clusters covering pairwise, dense and hub cases, plus short texts."""
    specs = [(8, 6, 1), (70, 12, 2), (140, 50, 4), (72, 200, 4), (3000, 6, 90)]
    texts = [
        text
        for seed, spec in enumerate(specs)
        for text in make_near_duplicates(seed, *spec)
    ]
    texts += [f"{prose(9, 60)} {prose(100 + i, i)}" for i in range(40)]
    texts += ["a b", "A\tb", "a b a", "É", "é", "a a a a a a", "a a a a a", "a\xa0b"]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


@pytest.fixture
def sent_on(monkeypatch):
    """Record how many sets each join passes to the cross-partition comparison."""
    counts, original = [], jaccard._pairs_of_parts

    def spy(partitioned_df):
        counts.append(partitioned_df.count())
        return original(partitioned_df)

    monkeypatch.setattr(jaccard, "_pairs_of_parts", spy)
    return counts


@settings(max_examples=200)
@given(
    *[st.sets(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 99), min_size=1)] * 2
)
def test_bitmap_bound_never_underestimates_overlap(set_a, set_b):
    sets = [np.array(sorted(s), np.int64) for s in (set_a, set_b)]
    signatures = shingles.build_bitmaps(sets)

    (bound,) = shingles.overlap_upper_bound(
        signatures[0], signatures[1:], len(set_a) + len(set_b)
    )

    assert bound >= shingles.intersection_size(*sets) == len(set_a & set_b)


@settings(max_examples=300)
@given(st.integers(1, 100), st.integers(1, 400))
def test_size_compatible_sets_require_at_least_one_match(percent, size):
    similarity = Similarity(threshold=Fraction(percent, 100))
    candidate_sizes = np.arange(size, similarity.largest_partner(size) + 1)

    assert similarity.least_meetings(size, candidate_sizes).min() >= 1


@pytest.mark.parametrize("batch_rows", [1, 7, 33, 1000])
def test_size_compatible_postings_link_directly_or_via_hub_without_duplicates(
    batch_rows,
):
    rng = random.Random(0)
    lengths = {-1: 2, -2: 32, -3: 33, -4: 120, -5: 400}
    postings = sorted(
        (shingle, rng.randint(100, 100 + n // 2 * (n > 33)), node)
        for shingle, n in lengths.items()
        for node in range(-1000 * shingle, -1000 * shingle + n)
    )
    batches = pa.table(list(zip(*postings)), ["shingle", "size", "node"]).to_batches(
        batch_rows
    )

    pairs = [
        pair
        for batch in neighbourhoods._generate_candidate_pairs(
            STRICT_SIMILARITY, batches
        )
        for pair in zip(batch["a"].tolist(), batch["b"].tolist())
    ]

    unique_pairs = set(pairs)
    assert len(unique_pairs) == len(pairs)
    for (shingle, size, a), (other_shingle, other_size, b) in combinations(postings, 2):
        if (
            shingle == other_shingle
            and other_size <= STRICT_SIMILARITY.largest_partner(size)
        ):
            assert (b, a) in unique_pairs or {
                (a, shingle),
                (b, shingle),
            } <= unique_pairs


@pytest.mark.parametrize("edges_per_task", [10_000, 60])
def test_connected_components_on_path_star_and_random_graphs(table, edges_per_task):
    rng = random.Random(0)
    edges = [(i, i + 1) for i in range(100)] + [(500, 400 + i) for i in range(101)]
    edges += [(rng.randrange(-200, 0), rng.randrange(-200, 0)) for _ in range(100)]

    result = connected_components(table(edges, "a long, b long"), edges_per_task)

    assert_rows_equal(
        result,
        reference_components({node for edge in edges for node in edge}, edges).items(),
    )


def test_star_reduction_removes_edges_and_preserves_components(table, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    edges = [
        edge for start in (0, 100) for edge in combinations(range(start, start + 30), 2)
    ]
    nodes = {node for edge in edges for node in edge}

    star_edges = reduce_to_star_edges(
        table(edges, "a long, b long").coalesce(2), max_edges=120
    ).collect()

    assert len(star_edges) < len(edges) / 2
    assert reference_components(nodes, star_edges) == reference_components(nodes, edges)


@pytest.mark.parametrize(
    ("similarity", "sets_per_part"),
    [(STRICT_SIMILARITY, 512), (Similarity(), 16), (Similarity(2, Fraction(2, 5)), 64)],
)
def test_clusters_match_brute_force(
    table, families, similarity, sets_per_part, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "150")

    clusters = cluster_near_duplicates(
        table(families, DOCUMENTS_SCHEMA), similarity, sets_per_part
    )

    assert_rows_equal(clusters, brute_force_groups(families, similarity))


def test_similar_pairs_of_distinct_texts_match_brute_force(table, families):
    min_id_by_set = {
        shingle_set(text, 4): doc_id for doc_id, text in reversed(families)
    }

    pairs = find_similar_pairs(
        table(families, DOCUMENTS_SCHEMA), STRICT_SIMILARITY, sets_per_part=32
    )

    assert_rows_equal(
        pairs,
        brute_force_similar_pairs(
            {doc_id: s for s, doc_id in min_id_by_set.items()}, STRICT_SIMILARITY
        ),
    )


def test_similarity_threshold_is_inclusive(table):
    sizes = {"a": (20, 17), "b": (20, 16), "c": (140, 119), "d": (140, 118)}
    texts = [" ".join(f"{w}{i}" for i in range(n + 3)) for w in sizes for n in sizes[w]]

    clusters = cluster_near_duplicates(
        table(enumerate(texts), DOCUMENTS_SCHEMA), STRICT_SIMILARITY
    )

    assert [row.component_id for row in sorted(clusters.collect())] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
        7,
    ]


def test_large_near_duplicate_cluster_skips_cross_partition_comparison(table, sent_on):
    docs = table([(i, f"{prose(1)} {i}") for i in range(3000)], DOCUMENTS_SCHEMA)

    assert_rows_equal(
        cluster_near_duplicates(docs).groupBy("component_id").count(), [(0, 3000)]
    )
    assert sent_on == [0]


def test_unranked_common_phrases_do_not_link_unrelated_texts_or_hide_duplicates(
    table, monkeypatch
):
    monkeypatch.setattr(neighbourhoods, "RANKED_SHINGLES", 1)
    rng = random.Random(0)
    phrases = [prose(10_000 + i, 4) for i in range(60)]
    passages = (f"{prose(i, 30)} {rng.choice(phrases)}" for i in range(8000))
    texts = list(map(" ".join, batched(passages, 4)))
    docs = table(
        enumerate([*texts, *(f"{text} more" for text in texts[:50])]), DOCUMENTS_SCHEMA
    )

    _, _, members = jaccard._prepare_candidates(docs, STRICT_SIMILARITY)

    neighbourhood_by_id = dict(members.select("doc_id", "neighbourhood").collect())
    assert all(
        neighbourhood_by_id[i] == neighbourhood_by_id[len(texts) + i] for i in range(50)
    )
    assert len(neighbourhood_by_id) < 150


def test_splitting_by_exact_counts_preserves_all_pairs(table, families, monkeypatch):
    monkeypatch.setattr(jaccard, "SPRAWLING_PARTS", 1)
    # Each page is similar to the base template, but not to the other pages.
    pages = [
        prose(20, 100),
        *(f"{prose(20, 100)} {prose(200 + i, 12)}" for i in range(80)),
    ]
    rows = [*families, *enumerate(pages, len(families))]
    min_id_by_set = {shingle_set(text, 4): doc_id for doc_id, text in reversed(rows)}

    clusters = cluster_near_duplicates(
        table(rows, DOCUMENTS_SCHEMA), STRICT_SIMILARITY, sets_per_part=16
    )
    pairs = find_similar_pairs(
        table(rows, DOCUMENTS_SCHEMA), STRICT_SIMILARITY, sets_per_part=16
    )

    assert_rows_equal(clusters, brute_force_groups(rows, STRICT_SIMILARITY))
    assert_rows_equal(
        pairs,
        brute_force_similar_pairs(
            {doc_id: s for s, doc_id in min_id_by_set.items()}, STRICT_SIMILARITY
        ),
    )


def test_chained_texts_and_templated_pages_skip_cross_partition_comparison(
    table, sent_on, monkeypatch
):
    monkeypatch.setattr(neighbourhoods, "RANKED_SHINGLES", 1)
    passages = [prose(20_000 + i, 60) for i in range(5)]
    chained = [
        f"{passages[i % 5]} {prose(i, 60)} {passages[(i + 1) % 5]}" for i in range(600)
    ]
    pages = [
        " ".join([prose(30_000, 100), *(f"{i}-{n}" for n in range(12))])
        for i in range(600)
    ]
    texts = [*chained, *pages, *(f"{text} more" for text in chained[:20])]

    clusters = cluster_near_duplicates(
        table(enumerate(texts), DOCUMENTS_SCHEMA), STRICT_SIMILARITY, sets_per_part=8
    )

    assert_rows_equal(
        clusters.select("doc_id", "component_id"), [(i, i % 1200) for i in range(1220)]
    )
    assert sent_on == [0]


def test_handles_edge_case_rows(odd_docs, no_docs):
    rows = made_up.make_edge_case_documents()

    clusters = cluster_near_duplicates(odd_docs).drop("n_shingles")
    deduplicated_df = drop_near_duplicates(odd_docs)

    canonical_ids = [
        (i, made_up.REPEATED if i == made_up.COPY else i) for i, *_ in rows
    ]
    assert_rows_equal(
        clusters, [(i, canonical, canonical) for i, canonical in canonical_ids]
    )
    assert deduplicated_df.dtypes == odd_docs.dtypes
    assert_rows_equal(deduplicated_df, {row for row in rows if row[0] != made_up.COPY})
    assert cluster_near_duplicates(no_docs).count() == 0


def test_job_matches_brute_force(spark, medium_data, documents):
    rows = [(doc_id, document["text"]) for doc_id, document in documents.items()]

    assert_rows_equal(
        queries.near_copy_groups(spark, medium_data),
        brute_force_groups(rows, STRICT_SIMILARITY),
    )
