"""Distributed connected components for graphs of any size and topology."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from voltscope.llm.batches import Columns, map_batches
from voltscope.operators.frames import aggregate
from voltscope.operators.joins import join_lookup
from voltscope.runtime import materialize

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``(node, component)`` for edges ``(a, b)``, labeling components by minimum node ID.

    Each round contracts every node into its first neighbor in a random order, which removes a
    constant fraction of the nodes on average, even on a long path. High-degree nodes are partially
    aggregated before each shuffle and salted in joins. Once at most ``edges_per_task`` edges
    remain, they are processed in a single task.
    """
    edges_df = materialize(edges_df.select("a", "b"))
    mappings: list[DataFrame] = []
    while edges_df.count() > edges_per_task:
        symmetric_df = edges_df.selectExpr("stack(2, a, b, b, a) AS (node, other)")
        seed = len(mappings)
        sort_keys = (
            f"struct(xxhash64({seed}, {name}), {name} AS id)"
            for name in symmetric_df.columns
        )
        parent_expr = f"min(least({', '.join(sort_keys)})).id"
        mappings.append(
            materialize(aggregate(symmetric_df, ["node"], {"component": parent_expr}))
        )
        contracted_df = _remap_column(
            _remap_column(edges_df, "a", mappings[-1]), "b", mappings[-1]
        ).where("a != b")
        edges_df = materialize(
            contracted_df.selectExpr(
                "least(a, b) AS a", "greatest(a, b) AS b"
            ).distinct()
        )

    labels_df = reduce_to_star_edges(edges_df.coalesce(1), edges_per_task).toDF(
        "node", "component"
    )
    if not mappings:
        return materialize(labels_df)
    for mapping_df in reversed(mappings):
        labels_df = materialize(_remap_column(mapping_df, "component", labels_df))
    min_nodes_df = aggregate(labels_df, ["component"], {"least": "min(node)"})
    return materialize(_remap_column(labels_df, "component", min_nodes_df))


def reduce_to_star_edges(
    edges_df: DataFrame, max_edges: int = EDGES_PER_TASK
) -> DataFrame:
    """Sparsify the edges ``(a, b)`` without a shuffle, preserving connected components.

    Each task processes its edges in chunks of about ``max_edges`` (a single chunk if they fit) and
    emits one edge from each node to the minimum node reachable within the chunk.
    """
    return map_batches(
        edges_df.select("a", "b"),
        partial(_iter_star_edges, max_edges),
        "a long, b long",
    )


def _remap_column(df: DataFrame, column: str, mapping_df: DataFrame) -> DataFrame:
    """Remap ``column`` using the (old, new) pairs in ``mapping_df``, keeping unmatched values."""
    joined_df = join_lookup(df, mapping_df.toDF(column, "new"), column, "left")
    return joined_df.selectExpr(
        *(
            f"ifnull(new, {name}) AS {name}" if name == column else name
            for name in df.columns
        )
    )


def _iter_star_edges(
    max_edges: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    edge_arrays, n_edges = [], 0
    for batch in batches:
        edge_arrays.append(np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]))
        n_edges += len(batch)
        if n_edges > max_edges:
            yield _link_to_min_nodes(edge_arrays)
            edge_arrays, n_edges = [], 0
    if edge_arrays:
        yield _link_to_min_nodes(edge_arrays)


def _link_to_min_nodes(edge_arrays: Sequence[np.ndarray]) -> Columns:
    """Link each node to its component's minimum node, using union-find with path compression."""
    nodes, (a, b) = np.unique(np.hstack(edge_arrays), return_inverse=True)
    root = np.arange(len(nodes))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
        roots_differ = root[a] != root[b]
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]
    return {"a": nodes, "b": nodes[root]}
