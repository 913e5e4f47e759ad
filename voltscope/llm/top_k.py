"""Exact top-k maximum inner product search over vectors bucketed by norm.

Each query first searches the largest-norm candidates to get a score threshold. Dividing it by the
query norm and a bucket's maximum norm gives the minimum cosine similarity required in that bucket.
Above 1, the bucket is skipped. Near 1, a few coordinates prune most candidates. Otherwise,
candidates are pruned by norm. The remaining inner products are verified in integer arithmetic.

Queries and candidates are cogrouped into bounded-size tiles, so neither side has to fit in memory.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from voltscope.functions.sql import Sql, array, literal
from voltscope.llm.batches import ddl_to_arrow_schema
from voltscope.operators.frames import aggregate, derive
from voltscope.operators.ordering import descending, top_per_group
from voltscope.runtime import materialize, get_shuffle_partitions, compute_task_count

# Norms within this ratio share a band. int64 vectors span fewer than 600 bands.
BAND_RATIO = 1.1
MIN_TILE_ROWS = 1024
MAX_TILE_ROWS = 32_768
QUERY_BATCH_SIZE = 256
BUCKET_ROWS = 1024
PAIR_BATCH_SIZE = 16_384
FOCUS_COORDINATES = 6
# Relative tolerance on pruning bounds, well above any floating-point error.
FLOAT_TOLERANCE = 1e-9
INT64_INFO = np.iinfo(np.int64)
HIT_SCHEMA = "serial long, query_id long, vec_id long, score long"


@dataclass
class _Bucket:
    """Adjacent norm bands, hash-partitioned into cells of bounded size."""

    longest: float
    first_cell: int
    n_rows: int = 0
    n_cells: int = 0


class _Vectors(NamedTuple):
    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray

    def at(self, rows: np.ndarray | slice) -> _Vectors:
        return _Vectors(self.ids[rows], self.values[rows], self.norms[rows])


def quantize_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return ``(vec_id, vector)``, quantizing each ``embedding`` component to ``floor(scale * x)``.

    Non-finite components become null, which excludes the vector from searches.
    """
    quantized = (
        f"IF(abs(x) < {literal(math.inf)}, floor({scale} * CAST(x AS DOUBLE)), NULL)"
    )
    return embeddings.selectExpr(
        "vec_id", f"transform(embedding, x -> {quantized}) AS vector"
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    max_tile_rows: int = MAX_TILE_ROWS,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for up to ``k`` top candidates per query.

    Both inputs need ``vec_id`` and an integer ``vector``; other columns are ignored. Ties go to
    the smaller id, and a query never matches its own id. Rows with a null id, vector or component
    are dropped. Vectors with fewer dimensions are zero-padded, and rows are not deduplicated.
    Scores saturate at the int64 limits. Empty input yields an empty result.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    queries = _with_norms(queries)
    candidates = _with_norms(candidates)
    candidates, buckets = _bucket_by_norm(candidates, max_tile_rows)
    search = partial(
        _search, k=k, n_blocks=compute_task_count(queries.count(), max_tile_rows)
    )

    unbounded = derive(queries, {"cell": "0L", "to_beat": literal(-math.inf)})
    initial_hits = materialize(search(unbounded, candidates.where("cell = 0")))
    kth_score = f"IF(count(*) = {k}, double(min(score)), NULL)"
    thresholds = aggregate(initial_hits, ["serial"], {"to_beat": kth_score})
    bounded = queries.join(thresholds, "serial", "left").fillna({"to_beat": -math.inf})
    routed = derive(bounded, {"cell": f"explode({_cells_to_probe(buckets)})"}).where(
        "cell > 0"
    )
    hits = initial_hits.union(search(routed, candidates.where("cell > 0")))
    ranked = top_per_group(hits, ["serial"], [descending("score"), "vec_id"], k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")


def _with_norms(vectors: DataFrame) -> DataFrame:
    norm = "sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))"
    with_norms = vectors.selectExpr(
        "CAST(vec_id AS BIGINT) AS vec_id",
        "CAST(vector AS ARRAY<BIGINT>) AS vector",
        f"{norm} AS norm",
        "monotonically_increasing_id() AS serial",
    )
    return materialize(with_norms.where("vec_id IS NOT NULL AND norm IS NOT NULL"))


def _bucket_by_norm(
    candidates: DataFrame, max_tile_rows: int
) -> tuple[DataFrame, list[_Bucket]]:
    """Assign each candidate a ``cell``. Cells are numbered by descending norm."""
    banded = derive(candidates, {"band": f"CAST(log({BAND_RATIO}, 1 + norm) AS INT)"})
    bands = aggregate(
        banded, ["band"], {"n": "count(*)", "longest": "max(norm)"}
    ).collect()
    partition_rows = sum(band["n"] for band in bands) // get_shuffle_partitions(
        candidates.sparkSession
    )
    cell_rows = min(max(partition_rows, MIN_TILE_ROWS), max_tile_rows)
    buckets = [
        _Bucket(max((band["longest"] for band in bands), default=0.0), first_cell=0)
    ]
    bucket_by_band = [buckets[0]] * (
        max((band["band"] for band in bands), default=0) + 1
    )
    for band, n_rows, max_norm in sorted(bands, reverse=True):
        if buckets[-1].n_rows >= cell_rows:
            buckets.append(
                _Bucket(max_norm, buckets[-1].first_cell + buckets[-1].n_cells)
            )
        bucket = bucket_by_band[band] = buckets[-1]
        bucket.n_rows += n_rows
        bucket.n_cells = compute_task_count(bucket.n_rows, cell_rows)
    first_cell = array(str(bucket.first_cell) for bucket in bucket_by_band)
    n_cells = array(str(bucket.n_cells) for bucket in bucket_by_band)
    cell = f"{first_cell}[band] + pmod(xxhash64(serial), {n_cells}[band])"
    return derive(banded, {"cell": cell}), buckets


def _cells_to_probe(buckets: list[_Bucket]) -> Sql:
    """Build SQL listing all cells through the last bucket that could reach a query's threshold."""
    last_cells = array(
        f"IF(norm * {literal(bucket.longest * (1 + FLOAT_TOLERANCE))} >= to_beat, "
        f"{bucket.first_cell + bucket.n_cells - 1}, 0)"
        for bucket in buckets
    )
    return f"sequence(0L, array_max({last_cells}))"


def _search(
    queries: DataFrame, candidates: DataFrame, k: int, n_blocks: int
) -> DataFrame:
    """Find each cell's top ``k`` hits for the queries routed to it, one query block at a time."""
    schema = ddl_to_arrow_schema(HIT_SCHEMA)
    query_blocks = derive(queries, {"block": f"pmod(xxhash64(serial), {n_blocks})"})
    replicated = candidates.selectExpr(
        "vec_id",
        "vector",
        "norm",
        "cell",
        f"explode(sequence(0L, {n_blocks - 1})) AS block",
    )
    tiles = query_blocks.groupBy("cell", "block").cogroup(
        replicated.groupBy("cell", "block")
    )
    return tiles.applyInArrow(
        lambda left, right: _search_tile(left, right, k, schema), HIT_SCHEMA
    )


def _search_tile(
    query_table: pa.Table, candidate_table: pa.Table, k: int, schema: pa.Schema
) -> pa.Table:
    if not len(query_table) or not len(candidate_table):
        return schema.empty_table()
    columns = ["vec_id", "vector", "norm"]
    by_norm = candidate_table.select(columns).sort_by([("norm", "descending")])
    vectors = _vectors_from_arrow(
        pa.concat_tables(
            [query_table.select(columns), by_norm], promote_options="default"
        )
    )
    queries = vectors.at(slice(len(query_table)))
    candidates = vectors.at(slice(len(query_table), None))
    thresholds = query_table["to_beat"].to_numpy()
    serials = query_table["serial"].to_numpy()
    hit_batches = []
    for start in range(0, len(query_table), QUERY_BATCH_SIZE):
        chunk = slice(start, start + QUERY_BATCH_SIZE)
        rows, ids, scores = _top_k_hits(
            queries.at(chunk), thresholds[chunk].copy(), candidates, k
        )
        hits = [serials[chunk][rows], queries.ids[chunk][rows], ids, scores]
        hit_batches.append(pa.record_batch(hits, schema=schema))
    return pa.Table.from_batches(hit_batches)


def _vectors_from_arrow(table: pa.Table) -> _Vectors:
    lists = table["vector"].combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    values = np.zeros((len(table), max(lengths.max(), 1)), np.int64)
    values[np.arange(values.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return _Vectors(table["vec_id"].to_numpy(), values, table["norm"].to_numpy())


def _top_k_hits(
    queries: _Vectors, thresholds: np.ndarray, candidates: _Vectors, k: int
) -> np.ndarray:
    """Return query rows, ids and scores of the top hits, tightening ``thresholds`` in place."""
    hits = np.empty((3, 0), np.int64)
    max_component = np.abs(_unit_vectors(queries)).max(axis=1)
    for start in range(0, len(candidates.ids), BUCKET_ROWS):
        bucket = candidates.at(slice(start, start + BUCKET_ROWS))
        # Nonzero integer vectors have a norm of at least 1.
        min_cosine = (
            thresholds / np.maximum(queries.norms * bucket.norms[0], 0.5)
            - FLOAT_TOLERANCE
        )
        # Coordinate pruning is worthwhile once the cosine bound fixes the largest component's sign.
        use_coordinates = (min_cosine > 0) & (min_cosine**2 + max_component**2 > 1)
        coord_rows = np.flatnonzero(use_coordinates & (min_cosine <= 1))
        norm_rows = np.flatnonzero(~use_coordinates)
        pair_mask = np.zeros((len(thresholds), len(bucket.ids)), dtype=bool)
        pair_mask[coord_rows] = _prune_by_coordinates(
            queries.at(coord_rows), min_cosine[coord_rows], bucket
        )
        pair_mask[norm_rows] = _prune_by_norm(
            queries.at(norm_rows), thresholds[norm_rows], bucket, k
        )
        rows, columns = np.nonzero(pair_mask & (queries.ids[:, None] != bucket.ids))

        scores = _exact_inner_products(queries, rows, bucket, columns)
        hits = np.hstack([hits, [rows, bucket.ids[columns], scores]])
        hits = hits[:, np.lexsort((hits[1], ~hits[2], hits[0]))]
        rank = np.arange(hits.shape[1]) - hits[0].searchsorted(hits[0])
        full_rows, _, kth_scores = hits[:, rank == k - 1]
        thresholds[full_rows] = np.maximum(thresholds[full_rows], kth_scores)
        hits = hits[:, rank < k]
    return hits


def _unit_vectors(vectors: _Vectors) -> np.ndarray:
    return np.clip(vectors.values / np.maximum(vectors.norms, 1)[:, None], -1, 1)


def _prune_by_coordinates(
    queries: _Vectors, min_cosine: np.ndarray, bucket: _Vectors
) -> np.ndarray:
    """Return a mask of the pairs that could reach ``min_cosine``.

    Two vectors' angles to any axis differ by at most the angle between the vectors.
    """
    unit_queries = _unit_vectors(queries)
    unit_candidates = _unit_vectors(bucket).T
    max_angle = np.arccos(min_cosine) + math.sqrt(FLOAT_TOLERANCE)
    pair_mask = np.ones((len(unit_queries), len(bucket.ids)), dtype=bool)
    for axis in np.argsort(-np.abs(unit_queries), axis=1).T[:FOCUS_COORDINATES]:
        angle = np.arccos(unit_queries[np.arange(len(unit_queries)), axis])
        low, high = np.cos(np.clip([angle + max_angle, angle - max_angle], 0, np.pi))[
            :, :, None
        ]
        pair_mask &= (unit_candidates[axis] >= low) & (unit_candidates[axis] <= high)
    return pair_mask


def _prune_by_norm(
    queries: _Vectors, thresholds: np.ndarray, bucket: _Vectors, k: int
) -> np.ndarray:
    """Return a mask of possible top-k pairs, pruning by norm and then by floating-point score."""
    upper_bound = np.outer(queries.norms, bucket.norms)
    pair_mask = (upper_bound * (1 + FLOAT_TOLERANCE) >= thresholds[:, None]) & (
        queries.ids[:, None] != bucket.ids
    )
    n_eligible = np.flatnonzero(pair_mask.any(axis=0)).max(initial=-1) + 1
    products = queries.values.astype(float) @ bucket.values[:n_eligible].astype(float).T
    estimate = np.clip(products, INT64_INFO.min, INT64_INFO.max)
    error = FLOAT_TOLERANCE * upper_bound[:, :n_eligible]
    if n_eligible >= k:
        lower_bound = np.where(pair_mask[:, :n_eligible], estimate - error, -np.inf)
        thresholds = np.maximum(
            thresholds, np.partition(lower_bound, -k, axis=1)[:, -k]
        )
    pair_mask[:, :n_eligible] &= estimate + error >= thresholds[:, None]
    return pair_mask


def _exact_inner_products(
    queries: _Vectors, rows: np.ndarray, bucket: _Vectors, columns: np.ndarray
) -> np.ndarray:
    scores = np.empty(len(rows), np.int64)
    for start in range(0, len(rows), PAIR_BATCH_SIZE):
        chunk = slice(start, start + PAIR_BATCH_SIZE)
        scores[chunk] = np.vecdot(
            queries.values[rows[chunk]], bucket.values[columns[chunk]]
        )
    for i in np.flatnonzero(
        queries.norms[rows] * bucket.norms[columns] > INT64_INFO.max / 2
    ):
        product = queries.values[rows[i]].astype(object) @ bucket.values[
            columns[i]
        ].astype(object)
        scores[i] = min(max(product, INT64_INFO.min), INT64_INFO.max)
    return scores
