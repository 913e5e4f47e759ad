"""Exact Jaccard similarity join on word shingles.

Identical shingle sets are deduplicated, and sets are only compared within a cell: a bucket keyed by
neighbourhood and size band. Large cells are split into parts, and each tile compares two parts.
Popcounts of hashed bitmaps give an upper bound on each pair's overlap, and the remaining candidates
are verified by intersecting sorted arrays.

Pruning has no false negatives. Shingles are compared by 64-bit hash and whole sets by 128-bit hash.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from voltscope.functions.sql import Sql
from voltscope.llm.batches import Columns, to_long_list_array, map_groups, map_texts
from voltscope.llm.components import connected_components
from voltscope.llm.corpus import (
    TEXT_EXPR,
    unwrap_struct,
    hash128,
    exclude_keys,
    wrap_in_struct,
)
from voltscope.llm.neighbourhoods import (
    find_neighbourhoods,
    profile_sets,
    profile_texts,
)
from voltscope.llm.shingles import (
    Similarity,
    build_bitmaps,
    overlap_upper_bound,
    intersection_size,
    set_digest,
    build_shingle_sets,
)
from voltscope.operators.frames import aggregate, derive
from voltscope.operators.joins import join_lookup
from voltscope.runtime import materialize

SETS_PER_PART = 512
# Weight large sets more heavily so each part is bounded in both shingle count and set count.
LOAD = "greatest(size / 2048, 1)"
# Ratio of a part's sets to anchors, which are replicated to every part of a cell to connect them.
SETS_PER_ANCHOR = 16
# Above this many parts, counting a neighbourhood's shingles can shuffle less data than tiling it.
SPRAWLING_PARTS = 32
ROW_KEY = hash128("doc_id", "text")


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    sets_per_part: int = SETS_PER_PART,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, representative_id)`` for each row.

    ``component_id`` is the smallest ID in the row's connected component. ``representative_id`` is
    the smallest ID with an identical shingle set, and represents the row in ``find_similar_pairs``.

    Null and empty texts have no shingles and never match. Matching depends only on the text, so
    repeated rows are exact duplicates. A cluster's ID is null only if all of its IDs are null.
    Extra columns are ignored, and empty input yields an empty result.
    """
    clustered = _assign_clusters(docs, similarity, sets_per_part)
    return clustered.selectExpr(
        "doc_id",
        "size AS n_shingles",
        "head.doc_id AS component_id",
        "representative_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    sets_per_part: int = SETS_PER_PART,
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster, with all its columns."""
    clustered = _assign_clusters(docs, similarity, sets_per_part)
    key_stats = aggregate(
        clustered, ["key"], {"stays": "any(key = head.key)", "n_rows": "count(*)"}
    )
    duplicate_keys = materialize(key_stats.where("NOT stays OR n_rows > 1"))
    exact_duplicates = join_lookup(
        wrap_in_struct(docs, key=ROW_KEY), duplicate_keys.where("stays"), "key", "semi"
    )
    unique_docs = exclude_keys(docs, ROW_KEY, duplicate_keys.select("key"))
    return unique_docs.union(unwrap_struct(exact_duplicates.dropDuplicates(["key"])))


def find_similar_pairs(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    sets_per_part: int = SETS_PER_PART,
) -> DataFrame:
    """Return ``(doc_id, other_id, jaccard)`` for every similar pair of distinct shingle sets.

    Each set is identified by its smallest ID. Together with the representatives from
    ``cluster_near_duplicates``, this describes the full join without listing exact duplicates.
    The output is quadratic in cluster size, which ``cluster_near_duplicates`` avoids.
    """
    _, _, candidates = _prepare_candidates(docs, similarity)
    bucketed = _bucket_by_size(
        _split_large_neighbourhoods(candidates, similarity, sets_per_part), similarity
    )
    part_count_aggs = {
        "n_core": _num_parts(f"sum(IF(aloof, {LOAD}, 0))", sets_per_part),
        "n_loose": _num_parts(f"sum(IF(aloof, 0, {LOAD}))", sets_per_part),
    }
    cells = aggregate(bucketed, ["cell"], part_count_aggs).where("n_loose > 0")
    with_core_flag = derive(
        join_lookup(bucketed, cells, "cell"), {"component": "node", "in_core": "aloof"}
    )
    edges = _find_edges(_pairs_of_parts(with_core_flag), similarity, every_pair=True)
    return edges.selectExpr(
        "least(a_id, b_id) AS doc_id", "greatest(a_id, b_id) AS other_id", "jaccard"
    ).distinct()


def _prepare_candidates(
    docs: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return row profiles, distinct set profiles, and the full shingle sets that have neighbours.

    ``head`` identifies a row and sorts by ID with nulls last. Full sets are larger than their
    source texts, so they are recomputed for the few texts that need them.
    """
    texts = docs.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id", f"{ROW_KEY} AS key", f"{TEXT_EXPR} AS text"
    )
    sort_key = "struct(doc_id IS NULL AS unnamed, doc_id, key)"
    row_profiles = derive(
        materialize(profile_texts(texts, similarity)), {"head": sort_key}
    )
    profile_aggs = {
        name: f"first({name})" for name in ("size", "rare", "hubs", "tolerated")
    }
    set_aggs = {"head": "min(head)", "n": "count(*)", **profile_aggs}
    set_profiles = aggregate(row_profiles.where("size > 0"), ["digest"], set_aggs)
    neighbourhoods = find_neighbourhoods(
        derive(set_profiles, {"node": "head.key.high"}), similarity
    )
    candidates = map_texts(
        join_lookup(derive(texts, {"node": "key.high"}), neighbourhoods, "node"),
        partial(_compute_shingle_sets, similarity),
        "doc_id long, key struct<high: long, low: long>, neighbourhood long, digest binary, "
        "shingles array<long>",
    )
    node_cols = {
        "node": "monotonically_increasing_id()",
        "size": "size(shingles)",
        "head": sort_key,
    }
    return row_profiles, set_profiles, materialize(derive(candidates, node_cols))


def _assign_clusters(
    docs: DataFrame, similarity: Similarity, sets_per_part: int
) -> DataFrame:
    """Return ``(doc_id, key, size, head, representative_id)``; ``head`` is the cluster's first row."""
    row_profiles, set_profiles, candidates = _prepare_candidates(docs, similarity)
    bucketed = _bucket_by_size(
        _split_large_neighbourhoods(candidates, similarity, sets_per_part), similarity
    )
    components = _find_components(bucketed, similarity, sets_per_part)
    connected = join_lookup(
        candidates.select("node", "digest", "head"), components, "node"
    )
    cluster_heads = aggregate(connected, ["component"], {"head": "min(head)"})
    near_duplicates = join_lookup(
        connected.drop("head"), cluster_heads, "component"
    ).select("digest", "head")
    exact_duplicates = set_profiles.where("n > 1").selectExpr(
        "digest", "head", "head.doc_id AS original"
    )
    cluster_lookup = aggregate(
        exact_duplicates.unionByName(near_duplicates, allowMissingColumns=True),
        ["digest"],
        {"leader": "min(head)", "original": "min(original)"},
    )
    clustered = join_lookup(
        row_profiles.drop("rare", "hubs"), cluster_lookup, "digest", "left"
    )
    representative_expr = "ifnull(original, doc_id) AS representative_id"
    return clustered.selectExpr(
        "doc_id", "key", "size", "ifnull(leader, head) AS head", representative_expr
    )


def _split_large_neighbourhoods(
    candidates: DataFrame, similarity: Similarity, sets_per_part: int
) -> DataFrame:
    """Split oversized neighbourhoods using exact shingle counts.

    The counts also identify sets that cannot match each other, which are flagged as ``aloof``.
    Shared passages connect unrelated texts, and pages from one template all fall just below the
    threshold. Both cases would otherwise require a quadratic number of tiles.
    """
    sets = candidates.selectExpr("node", "doc_id", "size", "shingles", "neighbourhood")
    part_counts = aggregate(
        sets, ["neighbourhood"], {"n_parts": _num_parts(f"sum({LOAD})", sets_per_part)}
    )
    oversized = materialize(part_counts.where(f"n_parts > {SPRAWLING_PARTS}"))
    unflagged = derive(sets, {"aloof": "false"})
    if oversized.isEmpty():
        return unflagged

    sets_to_reassign = join_lookup(sets, oversized, "neighbourhood", "semi").drop(
        "neighbourhood"
    )
    profiles = materialize(profile_sets(sets_to_reassign, similarity))
    new_neighbourhoods = find_neighbourhoods(profiles, similarity).join(
        profiles.select("node", "aloof"), "node"
    )
    reassigned = materialize(join_lookup(sets_to_reassign, new_neighbourhoods, "node"))
    return join_lookup(unflagged, oversized, "neighbourhood", "anti").unionByName(
        reassigned
    )


def _bucket_by_size(candidates: DataFrame, similarity: Similarity) -> DataFrame:
    """Assign each set a ``cell`` for its log2 size band and each larger band that could match."""
    numerator, denominator = similarity.threshold.as_integer_ratio()
    bands_expr = f"sequence(length(bin(size)), length(bin(size * {denominator}L DIV {numerator})))"
    cell_expr = f"explode(transform({bands_expr}, band -> xxhash64(neighbourhood, band))) AS cell"
    return candidates.selectExpr(
        "node", "doc_id", "size", "shingles", "aloof", cell_expr
    )


def _find_components(
    bucketed: DataFrame, similarity: Similarity, sets_per_part: int
) -> DataFrame:
    """Return ``(node, component)`` for every set with at least one edge.

    The first pass compares each part only with itself and a few anchors. At linear cost, this
    resolves small cells and merges most of a large near-duplicate cluster into a core. The second
    pass compares the sets outside a cell's core with every set in the cell. Sets flagged ``aloof``
    also need no comparison with each other, so they form the core if their total load exceeds that
    of every component.
    """
    part_counts = aggregate(
        bucketed, ["cell"], {"n_parts": _num_parts(f"sum({LOAD})", sets_per_part)}
    )
    large_cells = materialize(part_counts.where("n_parts > 1"))
    with_part_counts = join_lookup(bucketed, large_cells, "cell", "left").fillna(
        {"n_parts": 1}
    )
    is_anchor = f"pmod(xxhash64(1, node), n_parts * {SETS_PER_ANCHOR}) = 0"
    target_parts = f"IF({is_anchor}, sequence(0, n_parts - 1), array(pmod(xxhash64(node), n_parts)))"
    partitioned = with_part_counts.selectExpr(
        "*", "node AS component", f"explode({target_parts}) AS part"
    )
    components = connected_components(
        _find_edges(derive(partitioned, {"other": "part"}), similarity)
    )
    if large_cells.isEmpty():
        return components

    label_expr = "ifnull(component, node)"
    labelled = derive(
        join_lookup(with_part_counts.where("n_parts > 1"), components, "node", "left"),
        {"component": label_expr, "party": f"IF(aloof, NULL, {label_expr})"},
    )
    cores = aggregate(
        aggregate(labelled, ["cell", "party"], {"load": f"sum({LOAD})"}),
        ["cell"],
        {
            "core": "max(struct(load, party)).party",
            "n_core": _num_parts("max(load)", sets_per_part),
            "n_loose": _num_parts("sum(load) - max(load)", sets_per_part),
        },
    )
    unresolved = join_lookup(labelled, cores.where("n_loose > 0"), "cell")
    edges = _find_edges(
        _pairs_of_parts(derive(unresolved, {"in_core": "party <=> core"})), similarity
    )
    return connected_components(edges.select("a", "b").union(components))


def _num_parts(load: Sql, sets_per_part: int) -> Sql:
    return f"ceil(({load}) / {sets_per_part})"


def _pairs_of_parts(placed: DataFrame) -> DataFrame:
    """Replicate each set to every ``(part, other)`` tile for its part, skipping core-core pairs."""
    part_expr = "IF(in_core, n_loose + pmod(xxhash64(node), n_core), pmod(xxhash64(node), n_loose))"
    other_parts = "sequence(0, n_loose - 1 + IF(in_core, 0, n_core))"
    return placed.selectExpr(
        "*", f"{part_expr} AS part", f"explode({other_parts}) AS other"
    )


def _find_edges(
    partitioned: DataFrame, similarity: Similarity, every_pair: bool = False
) -> DataFrame:
    tiles = partitioned.selectExpr(
        "cell",
        "least(part, other) AS low",
        "greatest(part, other) AS high",
        "part",
        "node",
        "doc_id",
        "component",
        "size",
        "shingles",
    )
    return map_groups(
        tiles,
        ["cell", "low", "high"],
        partial(_find_tile_edges, similarity, every_pair),
        "a long, b long, a_id long, b_id long, jaccard double",
    )


def _compute_shingle_sets(similarity: Similarity, batch: pa.RecordBatch) -> Columns:
    sets = build_shingle_sets(batch["text"], similarity.words)
    passthrough_cols = {
        name: batch[name] for name in ("doc_id", "key", "neighbourhood")
    }
    return {
        **passthrough_cols,
        "digest": list(map(set_digest, sets)),
        "shingles": to_long_list_array(sets),
    }


def _find_tile_edges(
    similarity: Similarity, every_pair: bool, tile: pa.Table
) -> Columns:
    """Find similar pairs in a tile, skipping already connected sets unless ``every_pair`` is set."""
    tile = tile.sort_by("size")
    size, part, node, component = (
        tile[name].to_numpy().astype(np.int64)
        for name in ("size", "part", "node", "component")
    )
    sets = np.split(
        tile["shingles"].combine_chunks().flatten().to_numpy(), np.cumsum(size)[:-1]
    )
    signatures = build_bitmaps(sets)
    within_part = tile["low"][0] == tile["high"][0]
    ends = size.searchsorted(similarity.largest_partner(size), side="right")
    left_indices, right_indices, scores = [], [], []
    for i, end in enumerate(ends[:-1]):
        candidates = np.arange(i + 1, end)
        candidates = candidates[within_part | (part[candidates] != part[i])]
        candidates = candidates[component[candidates] != component[i]]
        min_overlaps = similarity.least_overlap(size[i], size[candidates])
        may_match = (
            overlap_upper_bound(
                signatures[i], signatures[candidates], size[i] + size[candidates]
            )
            >= min_overlaps
        )
        for j, min_overlap in zip(
            candidates[may_match], min_overlaps[may_match], strict=True
        ):
            if (
                component[j] != component[i]
                and (overlap := intersection_size(sets[i], sets[j])) >= min_overlap
            ):
                left_indices.append(i)
                right_indices.append(j)
                scores.append(overlap / (size[i] + size[j] - overlap))
                if not every_pair:
                    component[component == component[j]] = component[i]
    a = np.array(left_indices, np.int64)
    b = np.array(right_indices, np.int64)
    ids = {"a_id": tile["doc_id"].take(a), "b_id": tile["doc_id"].take(b)}
    return {"a": node[a], "b": node[b], **ids, "jaccard": scores}
