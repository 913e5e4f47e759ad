"""Word shingle sets and the filtering bounds derived from a Jaccard threshold."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from voltscope.llm.batches import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    sorted_unique,
    split_words,
)

# Fibonacci hashing constant: the odd number nearest to 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
BITMAP_BITS_PER_SHINGLE = 4
# Extend the minimal prefix by one shingle per this many, to reduce false-positive candidates.
SHINGLES_PER_EXTRA = 50
# Extend it by about as much again, plus this constant, so some prefix shingles can be skipped.
MIN_TOLERATED = 2

Sizes = int | np.ndarray


@dataclass(frozen=True)
class Similarity:
    """Texts are similar if their sets of ``words``-word shingles reach a Jaccard ``threshold``.

    The threshold is a ``Fraction``, and all bounds are computed with integer arithmetic.
    """

    words: int = 5
    threshold: Fraction = Fraction(4, 5)

    def __post_init__(self) -> None:
        if self.words < 1 or not isinstance(self.threshold, Fraction):
            raise ValueError(
                "A similarity needs at least one word and a Fraction as threshold"
            )
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"The threshold must be above 0 and at most 1, not {self.threshold}"
            )

    def largest_partner(self, size: Sizes) -> Sizes:
        """Return the maximum size of a set that can be similar to a set of ``size``."""
        return size * self.threshold.denominator // self.threshold.numerator

    def least_overlap(self, size: Sizes, other_size: Sizes) -> Sizes:
        """Return the minimum overlap at which sets of these sizes are similar."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return -(-numerator * (size + other_size) // (numerator + denominator))

    def beyond_prefix(self, size: Sizes) -> Sizes:
        """Return a set's suffix length, which is less than its overlap with any similar set."""
        return np.maximum(
            self._spare(size) - self.tolerated(size) - size // SHINGLES_PER_EXTRA, 0
        )

    def tolerated(self, size: Sizes) -> Sizes:
        """Return how many prefix shingles can be skipped without missing a similar set."""
        max_suffix_len = self._spare(size)
        return np.minimum(
            MIN_TOLERATED + max_suffix_len // SHINGLES_PER_EXTRA, max_suffix_len
        )

    def least_meetings(self, size: Sizes, other_size: Sizes) -> Sizes:
        """Return the minimum prefix overlap (>= 1) of similar sets, less skippable shingles."""
        suffix_len = np.maximum(
            self.beyond_prefix(size), self.beyond_prefix(other_size)
        )
        return (
            self.least_overlap(size, other_size)
            - suffix_len
            - self.tolerated(np.maximum(size, other_size))
        )

    def _spare(self, size: Sizes) -> Sizes:
        """Return a set's overlap with the smallest possible similar set, minus one."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return -(-numerator * size // denominator) - 1


def build_shingle_sets(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing.

    A text shorter than ``n_words`` words yields one shingle, and a text with no words yields none.
    """
    vocabulary, codes, offsets = split_words(pc.ascii_lower(texts))
    word_bytes = vocabulary.cast(pa.binary()).to_pylist()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )
    # Zero-pad each text to complete short shingles and stop them from spanning two texts.
    starts = offsets + n_words * np.arange(len(offsets))
    padded = np.zeros(starts[-1] + n_words, np.uint64)
    padded[np.arange(len(codes)) + n_words * offsets_to_parent_indices(offsets)] = (
        hashes[codes]
    )
    shingles = np.zeros(starts[-1], np.uint64)
    for shift in range(n_words):
        shingles += padded[shift : shift + len(shingles)]
        shingles *= HASH_MULTIPLIER
        shingles ^= shingles >> np.uint64(32)
    lengths = np.diff(offsets)
    ends = starts[:-1] + np.maximum(lengths - n_words + 1, np.minimum(lengths, 1))
    signed_hashes = shingles.view(np.int64)
    return [sorted_unique(signed_hashes[start:end]) for start, end in zip(starts, ends)]


def set_digest(shingles: np.ndarray) -> bytes:
    """Return a 128-bit digest of a sorted shingle set."""
    return xxhash.xxh3_128_digest(shingles)


def build_bitmaps(shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Build one bitmap of 64-bit words per set by toggling the bit that each shingle hashes to."""
    sizes = [len(shingles) for shingles in shingle_sets]
    width = BITMAP_BITS_PER_SHINGLE * max(sizes) // 64 + 1
    word, bit = np.divmod(
        np.concatenate(shingle_sets).view(np.uint64) % (64 * width), 64
    )
    bitmaps = np.zeros((len(shingle_sets), width), np.uint64)
    np.bitwise_xor.at(
        bitmaps,
        (offsets_to_parent_indices(lengths_to_offsets(sizes)), word),
        np.uint64(1) << bit,
    )
    return bitmaps


def overlap_upper_bound(
    bitmap: np.ndarray, other_bitmaps: np.ndarray, size_sums: np.ndarray
) -> np.ndarray:
    """Return an upper bound on overlap. Each differing bit implies a shingle unique to one set."""
    return (
        size_sums - np.bitwise_count(bitmap ^ other_bitmaps).sum(axis=1, dtype=np.int64)
    ) // 2


def intersection_size(shingles: np.ndarray, other: np.ndarray) -> int:
    """Return the exact intersection size of two sorted, non-empty sets."""
    return np.count_nonzero(
        other.take(other.searchsorted(shingles), mode="clip") == shingles
    )
