"""Mix sources to target weights, producing shuffled shards that are each representative of the mix.

Each source's documents are hashed into small blocks, and its target becomes an exact block quota.
A splitting tree distributes the quotas across shards, each shard samples its own blocks, and
documents are shuffled within shards. There is no global sort, and a large source spans all tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import partial
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltscope.functions.sql import Sql
from voltscope.llm.batches import Columns, map_batches, lengths_to_offsets
from voltscope.llm.corpus import (
    WORD_COUNT_EXPR,
    unwrap_struct,
    with_preceding_sum,
    wrap_in_struct,
)
from voltscope.llm.splitting_tree import MAX_BLOCKS, SplittingTree
from voltscope.operators.frames import aggregate, derive
from voltscope.operators.joins import join_lookup
from voltscope.runtime import materialize, small_frame, compute_task_count

Source = str | None
Weights = Mapping[Source, float] | Sequence[float]

# One row per source is collected and broadcast, so the number of sources is capped.
MAX_SOURCES = 100_000
BLOCKS_PER_SLICE = 256


@dataclass(frozen=True)
class SourceQuota:
    """Sampling quota for one source: full epochs, plus the blocks before ``last_block``.

    From ``last_block`` itself, the partial epoch takes the documents with keys in ``picked``.
    """

    source: Source
    size: int
    target: Fraction
    n_blocks: int
    last_block: int = 0
    picked: tuple[int, ...] = ()

    @property
    def whole_passes(self) -> int:
        return self.target // self.size if self.size else 0

    @property
    def remainder(self) -> int:
        return round(self.target - self.whole_passes * self.size)

    @property
    def n_draws(self) -> int:
        return self.whole_passes * self.n_blocks + self.last_block + bool(self.picked)


@dataclass(frozen=True)
class Mixture:
    """A sampling plan to apply to the same rows it was computed from."""

    quotas: Sequence[SourceQuota]
    seed: int

    def targets(self, spark: SparkSession) -> DataFrame:
        """Return ``(source, source_size, target)``, with at most ``MAX_SOURCES`` rows."""
        rows = [
            (quota.source, quota.size, float(quota.target)) for quota in self.quotas
        ]
        return small_frame(
            spark, rows, "source string, source_size long, target double"
        )

    def draw(self, docs: DataFrame, blocks_per_shard: int = 32) -> DataFrame:
        """Return the sampled rows in order, with zero-based ``epoch``, ``shard`` and ``position``.

        A document appears once per epoch that samples it. Input columns are preserved unless they
        share a name with one of the three output columns.
        """
        n_blocks = np.array([quota.n_blocks for quota in self.quotas], np.int64)
        n_draws = np.array([quota.n_draws for quota in self.quotas], np.int64)
        n_shards = compute_task_count(int(n_draws.sum()), blocks_per_shard)
        tree = SplittingTree(n_blocks, n_draws, n_shards, self.seed)
        shard_assignments = map_batches(
            docs.sparkSession.range(n_shards),
            partial(_assign_blocks_to_shards, tree),
            "block_id long, epoch long, shard long",
        )
        rows = _assign_blocks(
            wrap_in_struct(docs, source="source", key=_key(self.seed)), self.quotas
        )
        sampled = join_lookup(rows, shard_assignments, "block_id").where(
            "epoch < whole_passes OR block < last_block OR array_contains(picked, key)"
        )
        with_sort_key = sampled.selectExpr(
            "whole", "epoch", "shard", "xxhash64(key, epoch) AS luck"
        )
        # Sort explicitly: the window's sort is pruned if the caller does not use ``position``.
        shuffled = with_sort_key.repartition("shard").sortWithinPartitions(
            "shard", "luck"
        )
        position_expr = "row_number() OVER (PARTITION BY shard ORDER BY luck) - 1L"
        return unwrap_struct(
            derive(shuffled, {"position": position_expr}), "epoch", "shard", "position"
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1,
    max_epochs: float = 3,
    seed: int = 42,
) -> DataFrame:
    """Plan a mixture by word count and sample it. See ``plan_mixture`` and ``Mixture.draw``."""
    return plan_mixture(
        compute_document_sizes(docs), weights, share, max_epochs, seed=seed
    ).draw(docs)


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize ``(doc_id, source, size)`` with sizes in words. Null text has no words."""
    return materialize(
        docs.selectExpr("doc_id", "source", f"{WORD_COUNT_EXPR} AS size")
    )


def plan_mixture(
    doc_sizes: DataFrame,
    weights: Weights,
    share: float = 1,
    max_epochs: float = 3,
    docs_per_block: int = 32,
    seed: int = 42,
) -> Mixture:
    """Plan a mixture of ``(doc_id, source, size)`` rows at ``share`` times their total size.

    ``weights`` is a mapping by source, or a sequence cycled over the sources in code point order.
    Unlisted sources have zero weight, and no source is sampled for more than ``max_epochs``
    epochs. Documents are never split, so a source misses its target by at most half a document.
    Blocks grow beyond ``docs_per_block`` if needed to stay within the splitting tree's limit.

    Null is a valid source that sorts last, and a null size counts as zero. Rows with the same
    source and id, including null ids, are sampled together. Empty input returns an empty mixture.
    The plan depends on the rows and the seed, not on partitioning.
    """
    rows = doc_sizes.selectExpr(
        "source", f"{_key(seed)} AS key", "ifnull(size, 0L) AS size"
    )
    totals = aggregate(rows, ["source"], {"size": "sum(size)", "n_docs": "count(*)"})
    sources = (
        totals.orderBy(F.asc_nulls_last("source")).limit(MAX_SOURCES + 1).collect()
    )
    if len(sources) > MAX_SOURCES:
        raise ValueError(
            f"Group the sources into at most {MAX_SOURCES} to give them weights"
        )
    sizes = {source: size for source, size, _ in sources}
    if not isinstance(weights, Mapping):
        weights = dict(zip(sizes, cycle(weights)))
    targets = compute_capped_targets(
        sizes, weights, Fraction(share), Fraction(max_epochs)
    )
    max_sampled_docs = sum(
        n * math.ceil(targets[source] / size) for source, size, n in sources if size
    )
    docs_per_block = max(
        docs_per_block, compute_task_count(max_sampled_docs, MAX_BLOCKS // 2)
    )
    quotas = [
        SourceQuota(
            source, size, targets[source], compute_task_count(n_docs, docs_per_block)
        )
        for source, size, n_docs in sources
    ]
    for index, block, remaining, documents in _find_cutoff_blocks(
        _assign_blocks(rows, quotas)
    ).collect():
        quotas[index] = replace(
            quotas[index],
            last_block=block,
            picked=_fill_remaining_quota(documents, remaining),
        )
    return Mixture(quotas, seed)


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    share: Fraction,
    max_epochs: Fraction,
) -> dict[Source, Fraction]:
    """Allocate the total by weight, redistributing any excess over a source's cap by weight."""
    if min([share, max_epochs, *weights.values()]) < 0:
        raise ValueError("Weights, share and passes cannot be negative")
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining_words = share * sum(sizes.values())
    remaining_weight = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        targets[source] = min(
            max_epochs * sizes[source],
            remaining_words * active_weights[source] / remaining_weight,
        )
        remaining_words -= targets[source]
        remaining_weight -= active_weights[source]
    return targets


def _key(seed: int) -> Sql:
    return f"xxhash64({seed}, doc_id)"


def _assign_blocks(rows: DataFrame, quotas: Sequence[SourceQuota]) -> DataFrame:
    """Add each row's source quota, its per-source ``block`` and its global ``block_id``."""
    block_offsets = lengths_to_offsets([quota.n_blocks for quota in quotas]).tolist()
    quota_rows = [
        (
            q.source,
            i,
            block_offsets[i],
            q.n_blocks,
            q.whole_passes,
            q.remainder,
            q.last_block,
            q.picked,
        )
        for i, q in enumerate(quotas)
    ]
    quota_lookup = small_frame(
        rows.sparkSession,
        quota_rows,
        "name string, number int, first_block long, n_blocks long, whole_passes long, "
        "remainder long, last_block long, picked array<long>",
    )
    block_expr = "pmod(key, n_blocks)"
    joined = rows.join(F.broadcast(quota_lookup), F.expr("source <=> name"))
    return derive(
        joined, {"block": block_expr, "block_id": f"first_block + {block_expr}"}
    )


def _find_cutoff_blocks(rows: DataFrame) -> DataFrame:
    """Return the last block of each source's partial epoch, its remaining quota and documents."""
    blocks = aggregate(
        rows, ["number", "remainder", "block", "block_id"], {"size": "sum(size)"}
    )
    sliced = derive(blocks, {"slice": f"block DIV {BLOCKS_PER_SLICE}"})
    running_totals = with_preceding_sum(sliced, "number", ["block"], "size")
    cutoff_blocks = running_totals.where(
        "preceding < remainder AND remainder <= preceding + size"
    )
    remaining_quotas = cutoff_blocks.selectExpr(
        "block_id", "remainder - preceding AS room"
    )
    cutoff_rows = join_lookup(rows, remaining_quotas, "block_id")
    group_cols = ["number", "block", "room"]
    documents = aggregate(cutoff_rows, [*group_cols, "key"], {"size": "sum(size)"})
    return aggregate(
        documents, group_cols, {"documents": "collect_list(struct(key, size))"}
    )


def _fill_remaining_quota(
    documents: Sequence[tuple[int, int]], remaining: int
) -> tuple[int, ...]:
    """Select keys that fit in hash order, plus the smallest skipped one if it reduces the error."""
    selected, skipped = [], []
    for key, size in sorted(documents):
        if size <= remaining:
            selected.append(key)
            remaining -= size
        else:
            skipped.append((size, key))
    if skipped and min(skipped)[0] < 2 * remaining:
        selected.append(min(skipped)[1])
    return tuple(selected)


def _assign_blocks_to_shards(
    tree: SplittingTree, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    block_offsets = lengths_to_offsets(tree.n_blocks)
    for batch in batches:
        for shard in batch["id"].to_pylist():
            source, epoch, block = tree.blocks_of(shard)
            shards = np.full(len(block), shard)
            yield {
                "block_id": block_offsets[source] + block,
                "epoch": epoch,
                "shard": shards,
            }
