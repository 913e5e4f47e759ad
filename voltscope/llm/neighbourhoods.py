"""Group a corpus into neighbourhoods by prefix filtering, so similar texts always share one.

Under a global shingle ordering, similar sets must share several shingles in their short prefixes.
Sorting frequent shingles last keeps licence lines and other boilerplate out of the prefixes. The
ordering affects only performance, never which texts are considered similar.

A large corpus has more boilerplate shingles than can be ranked, so most prefixes contain one or
two. Each prefix can ignore a few, which stops them from linking all texts into one neighbourhood.
If texts still end up linked, their shingles can be reordered by exact counts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltscope.llm.batches import Columns, to_long_list_array, map_batches, map_texts
from voltscope.llm.components import connected_components, reduce_to_star_edges
from voltscope.llm.shingles import Similarity, set_digest, build_shingle_sets
from voltscope.operators.frames import aggregate, derive
from voltscope.operators.joins import join_lookup

# Number of most frequent shingles to broadcast with their counts, at 16 bytes each.
RANKED_SHINGLES = 2**19
# A shingle with at least this count is a hub and generates no candidate pairs.
HUB_COUNT = 64
# Any other shingle acts as a hub for a dense group: more than this many of its similar-sized sets.
CROWD = 32

PREFIX_SCHEMA = "size long, rare array<long>, hubs array<long>, tolerated long"
TEXT_SCHEMA = (
    f"doc_id long, key struct<high: long, low: long>, digest binary, {PREFIX_SCHEMA}"
)
SET_SCHEMA = f"node long, aloof boolean, {PREFIX_SCHEMA}"
MEETING_SCHEMA = "a long, b long, is_hub boolean, needed long"


def profile_texts(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Replace ``text`` in ``(doc_id, key, text)`` with its shingle set's size, digest and prefix.

    The prefix is split into two arrays: ``hubs`` holds frequent shingles and ``rare`` the rest.
    ``tolerated`` is the number of hubs the set can ignore.
    """
    repeats = map_texts(
        texts, partial(_find_repeated_shingles, similarity), "shingle long, n long"
    )
    counts = aggregate(repeats, ["shingle"], {"n": "sum(n)"})
    top_shingles = (
        counts.orderBy(F.desc("n"), "shingle")
        .limit(RANKED_SHINGLES)
        .toArrow()
        .sort_by("shingle")
    )
    # Append a sentinel so that searchsorted always returns a valid index.
    ranking = texts.sparkSession.sparkContext.broadcast(
        (
            np.append(top_shingles["shingle"].to_numpy(), np.iinfo(np.int64).max),
            np.append(top_shingles["n"].to_numpy(), 0),
        )
    )
    return map_texts(
        texts, partial(_build_text_profiles, similarity, ranking), TEXT_SCHEMA
    )


def profile_sets(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute prefixes by exact counts for ``(node, size, shingles)`` rows that share a shingle.

    Unlike ``profile_texts``, this shuffles every shingle. In return, shingles unique to a set fill
    its prefix first. A set is flagged ``aloof`` if it shares too few shingles to match any set at
    least as large as itself, so two ``aloof`` sets are never similar.
    """
    postings = sets.selectExpr("node", "size", "explode(shingles) AS shingle")
    counts = aggregate(postings, ["shingle"], {"n": "count(*)"})
    shared_postings = join_lookup(postings, counts.where("n > 1"), "shingle")
    sorted_shingles_expr = "sort_array(collect_list(struct(shingle, n)))"
    grouped = aggregate(
        shared_postings, ["node", "size"], {"shared": sorted_shingles_expr}
    )
    arrays = grouped.select("node", "size", "shared.shingle", "shared.n")
    return map_batches(arrays, partial(_build_set_profiles, similarity), SET_SCHEMA)


def find_neighbourhoods(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``(node, neighbourhood)`` for the profiles, keyed by ``node``, that may have a match.

    Sets are neighbours if their prefixes overlap enough, or if they share a hub and both have
    more hubs than they can ignore. A set emits at most ``CROWD`` rows per prefix shingle,
    regardless of how many sets are similar to it.
    """
    postings = sets.selectExpr("explode(rare) AS shingle", "size", "node")
    sorted_postings = postings.repartition("shingle").sortWithinPartitions(
        "shingle", "size", "node"
    )
    candidate_pairs = map_batches(
        sorted_postings, partial(_generate_candidate_pairs, similarity), MEETING_SCHEMA
    )
    pair_counts = aggregate(candidate_pairs, candidate_pairs.columns, {"n": "count(*)"})
    # Hubs are graph nodes too. A hash collision with a set only merges two neighbourhoods.
    hub_edges = sets.selectExpr("node", "explode(hubs)", "true", "tolerated + 1")
    candidate_edges = (
        pair_counts.where("is_hub OR n >= needed").drop("n").union(hub_edges)
    )
    with_hub_counts = derive(
        candidate_edges, {"n_hubs": "count_if(is_hub) OVER (PARTITION BY a)"}
    )
    edges = with_hub_counts.where("NOT is_hub OR n_hubs >= needed")
    return connected_components(reduce_to_star_edges(edges)).toDF(
        "node", "neighbourhood"
    )


def _find_repeated_shingles(similarity: Similarity, batch: pa.RecordBatch) -> Columns:
    """Count shingles shared by distinct sets in a batch, where frequent ones tend to repeat."""
    sets = {
        set_digest(shingle_set): shingle_set
        for shingle_set in build_shingle_sets(batch["text"], similarity.words)
    }
    shingles, counts = np.unique(
        np.concatenate(list(sets.values())), return_counts=True
    )
    return {"shingle": shingles[counts > 1], "n": counts[counts > 1]}


def _build_text_profiles(
    similarity: Similarity, ranking: Broadcast, batch: pa.RecordBatch
) -> Columns:
    ranked_shingles, ranked_counts = ranking.value

    def lookup_counts(shingles: np.ndarray) -> np.ndarray:
        indices = ranked_shingles.searchsorted(shingles)
        return np.where(ranked_shingles[indices] == shingles, ranked_counts[indices], 0)

    sets = build_shingle_sets(batch["text"], similarity.words)
    sizes = np.array([len(shingles) for shingles in sets], np.int64)
    return {
        "doc_id": batch["doc_id"],
        "key": batch["key"],
        "digest": [set_digest(shingles) for shingles in sets],
        **_compute_prefixes(similarity, sizes, sets, list(map(lookup_counts, sets))),
    }


def _build_set_profiles(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        sizes = batch["size"].to_numpy().astype(np.int64)
        sets, counts = (
            [row.values.to_numpy() for row in batch[name]] for name in ("shingle", "n")
        )
        has_low_overlap = batch[
            "n"
        ].value_lengths().to_numpy() < similarity.least_overlap(sizes, sizes)
        yield {
            "node": batch["node"],
            "aloof": has_low_overlap,
            **_compute_prefixes(similarity, sizes, sets, counts),
        }


def _compute_prefixes(
    similarity: Similarity,
    sizes: np.ndarray,
    sets: Sequence[np.ndarray],
    counts: Sequence[np.ndarray],
) -> Columns:
    """Build prefixes ordered by count, then hash. Shingles omitted from ``sets`` rank first."""
    rare, hubs = [], []
    for shingles, shingle_counts, suffix_length in zip(
        sets, counts, similarity.beyond_prefix(sizes), strict=True
    ):
        prefix = np.argsort(shingle_counts, kind="stable")[
            : max(len(shingles) - suffix_length, 0)
        ]
        is_hub = shingle_counts[prefix] >= HUB_COUNT
        rare.append(shingles[prefix[~is_hub]])
        hubs.append(shingles[prefix[is_hub]])
    hub_tolerance = similarity.tolerated(sizes)
    return dict(
        size=sizes,
        rare=to_long_list_array(rare),
        hubs=to_long_list_array(hubs),
        tolerated=hub_tolerance,
    )


def _generate_candidate_pairs(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Pair each posting with earlier postings that have the same shingle and a similar size.

    In a dense group (see ``CROWD``), each posting is instead linked once to the shingle as a hub.
    ``needed`` is the minimum prefix overlap for a similar pair or, for a hub edge, the smallest
    number of hubs that the set cannot ignore.
    """
    prev_postings = np.empty((3, 0), np.int64)
    prev_linked = np.empty(0, bool)
    for batch in batches:
        postings = np.hstack(
            [prev_postings, [column.to_numpy() for column in batch.columns]]
        )
        shingle, size, node = postings

        def filter_candidates(rows: np.ndarray, lag: int) -> np.ndarray:
            rows = rows[rows >= lag]
            rows = rows[shingle[rows - lag] == shingle[rows]]
            return rows[size[rows] <= similarity.largest_partner(size[rows - lag])]

        rows = np.arange(prev_postings.shape[1], len(node))
        ends_dense_group = np.zeros(len(node) + CROWD, dtype=bool)
        ends_dense_group[filter_candidates(rows, CROWD)] = True
        in_dense_group = sliding_window_view(ends_dense_group, CROWD + 1).any(axis=1)
        already_linked = np.pad(prev_linked, (0, len(batch)))
        needs_link = in_dense_group & ~already_linked
        yield _build_edges(
            node[needs_link],
            shingle[needs_link],
            similarity.tolerated(size[needs_link]) + 1,
            is_hub=True,
        )

        rows = rows[~ends_dense_group[rows]]
        for lag in range(1, CROWD):
            rows = filter_candidates(rows, lag)
            if not len(rows):
                break
            min_overlap = similarity.least_meetings(size[rows - lag], size[rows])
            yield _build_edges(node[rows], node[rows - lag], min_overlap, is_hub=False)
        prev_postings = postings[:, -CROWD:]
        prev_linked = (in_dense_group | already_linked)[-CROWD:]


def _build_edges(
    a: np.ndarray, b: np.ndarray, needed: np.ndarray, is_hub: bool
) -> Columns:
    return {"a": a, "b": b, "is_hub": np.full(len(a), is_hub), "needed": needed}
