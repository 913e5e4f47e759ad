"""Allocation of exact block quotas to shards, which each shard can compute independently."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# NumPy's hypergeometric sampler requires a population smaller than this.
MAX_BLOCKS = 10**9
FEISTEL_ROUNDS = 4


@dataclass(frozen=True)
class SplittingTree:
    """Samples ``quotas[s]`` of the ``n_blocks[s]`` blocks in each source ``s`` across shards.

    A quota larger than the block count results in multiple epochs over the source. A final partial
    epoch covers the lowest-numbered blocks.
    """

    n_blocks: np.ndarray
    quotas: np.ndarray
    n_shards: int
    seed: int

    def __post_init__(self) -> None:
        if self.quotas.sum() >= MAX_BLOCKS:
            raise ValueError(
                "The mix has too many blocks; put more documents into each"
            )

    def share_of(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the shard's first sample index and sample count for each source.

        Each node bisects its shard range and splits its quotas with a hypergeometric draw. The RNG
        is seeded per node, so all shards under a node compute the same split.
        """
        total = int(self.quotas.sum())
        starts = np.zeros_like(self.quotas)
        quotas = self.quotas
        low, high = 0, self.n_shards
        while high - low > 1:
            middle = (low + high) // 2
            n_left = total * middle // self.n_shards - total * low // self.n_shards
            rng = np.random.default_rng([self.seed, low, high])
            left_quotas = rng.multivariate_hypergeometric(quotas, n_left)
            if shard < middle:
                high, quotas = middle, left_quotas
            else:
                low = middle
                quotas = quotas - left_quotas
                starts = starts + left_quotas
        return starts, quotas

    def blocks_of(self, shard: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each sample's source, epoch and block. The triple is unique across all shards."""
        starts, quotas = self.share_of(shard)
        source = np.repeat(np.arange(len(quotas)), quotas)
        sample_index = (
            np.arange(len(source)) + (starts + quotas - np.cumsum(quotas))[source]
        )
        n_blocks = self.n_blocks[source]
        epoch, position = np.divmod(sample_index, n_blocks)
        epoch_size = np.minimum(n_blocks, self.quotas[source] - epoch * n_blocks)
        return (
            source,
            epoch,
            permute_indices(
                position, epoch_size, epoch * len(quotas) + source, self.seed
            ),
        )


def permute_indices(
    indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray, seed: int
) -> np.ndarray:
    """Map each index through a pseudorandom permutation of ``range(size)``, one per key.

    A Feistel network permutes the range up to the next power of four without a lookup table. It is
    reapplied to any out-of-range result (cycle walking).
    """
    multipliers = np.random.default_rng(seed).integers(
        2**64, size=FEISTEL_ROUNDS, dtype=np.uint64
    )
    half_bits = (np.frexp(sizes)[1].astype(np.uint64) + 1) // 2
    result = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        bits = half_bits[pending]
        key = keys[pending].astype(np.uint64) + 1 << 32
        left = result[pending] >> bits
        right = result[pending] & (1 << bits) - 1
        for multiplier in multipliers | 1:
            mixed = (right + key) * multiplier
            left, right = right, left ^ (
                (mixed ^ mixed >> 32) * multiplier >> 64 - bits
            )
        result[pending] = left << bits | right
        pending = pending[result[pending] >= sizes[pending]]
    return result.astype(np.int64)
