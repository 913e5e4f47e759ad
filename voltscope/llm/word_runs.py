"""Count the pages that share a word n-gram (a "run"), within one tile of pages and across tiles.

Most n-grams are unique, so tiles first exchange only a short fingerprint (a "mark") of each. The
full hash is sent only if the n-gram repeats within the tile or another tile has its fingerprint.
Equal n-grams have equal fingerprints, so no duplicate is missed, and the full hashes resolve
fingerprint collisions.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard

from voltscope.llm.batches import (
    Columns,
    EncodedWords,
    lengths_to_offsets,
    offsets_to_parent_indices,
    run_start_mask,
    sorted_unique,
)
from voltscope.llm.shingles import HASH_MULTIPLIER
from voltscope.llm.suffix_arrays import (
    trailing_window_max,
    max_owner_counts,
    ngram_owner_counts,
)

# Sentinel n-gram present on every page, so the page total is aggregated with the n-gram counts.
EVERY_PAGE = 0


class HashPartitioner(NamedTuple):
    """Reduces hashes to ``n_marks`` possible fingerprints, range-partitioned into buckets."""

    n_marks: int
    per_bucket: int

    def marks(self, hashes: np.ndarray) -> np.ndarray:
        """Return the fingerprint of each hash."""
        return (hashes.view(np.uint64) % self.n_marks).view(np.int64)


class Runs:
    """The n-grams of ``length`` words in a tile's blocks. Matches must share the same tag path.

    In the token stream, short blocks are padded to ``length`` so they can match as a whole, and
    each block ends in a unique separator token so no match crosses a block boundary.
    """

    def __init__(
        self,
        words: EncodedWords,
        paths: np.ndarray,
        block_pages: np.ndarray,
        length: int,
    ) -> None:
        self.words = words
        self.paths = paths
        self.page_of = block_pages
        self.length = length
        self.offsets = lengths_to_offsets(
            np.maximum(np.diff(words.offsets), length) + 1
        )
        self.block_of = offsets_to_parent_indices(self.offsets)
        padding = (self.offsets - words.offsets)[
            offsets_to_parent_indices(words.offsets)
        ]
        self.places = np.arange(len(words.codes)) + padding

    def pages_in_tile(self) -> np.ndarray:
        """Return, per word, the highest in-tile distinct page count of any n-gram covering it."""
        return max_owner_counts(
            self._tokens(), self.page_of[self.block_of], self.length
        )[self.places]

    def marked(self, partitioner: HashPartitioner) -> Columns:
        """Return the distinct n-gram fingerprints, compressed into one row per bucket."""
        fingerprints = sorted_unique(partitioner.marks(self._hashes()[1]))
        buckets, compressed = _compress_hashes(
            fingerprints // partitioner.per_bucket, fingerprints
        )
        return {"bucket": buckets, "marks": compressed}

    def counted(
        self, n_pages: int, partitioner: HashPartitioner, shared: pa.Table
    ) -> Columns:
        """Return the hash and page count of each potentially duplicate n-gram, one row per bucket.

        ``shared`` holds this tile's rows from ``shared_marks``.
        """
        starts, hashes = self._hashes()
        counts = ngram_owner_counts(
            self._tokens(), self.page_of[self.block_of], self.length
        )[starts]
        is_shared = pc.is_in(
            partitioner.marks(hashes), pa.array(_decompress_hashes(shared)[0])
        )
        is_candidate = is_shared.to_numpy(zero_copy_only=False) | (counts > 1)
        ngrams, first_indices = np.unique(
            np.append(hashes[is_candidate], EVERY_PAGE), return_index=True
        )
        counts = np.append(counts[is_candidate], n_pages)[first_indices]
        bucket_ids = partitioner.marks(ngrams) // partitioner.per_bucket
        order = np.argsort(bucket_ids, kind="stable")
        buckets, lists = _group_runs_by_key(
            bucket_ids[order], ngrams[order], counts[order]
        )
        return {"bucket": buckets, **lists}

    def pages_overall(self, totals: pa.Table) -> tuple[np.ndarray, int]:
        """Return the global equivalent of ``pages_in_tile`` and the total page count.

        ``totals`` holds this tile's rows from ``add_up``.
        """
        ngrams, counts = (pc.list_flatten(totals[name]) for name in ("runs", "n_pages"))
        starts, hashes = self._hashes()
        match_indices = pc.index_in(np.append(hashes, EVERY_PAGE), ngrams)
        page_counts = counts.take(match_indices).fill_null(1).to_numpy()
        counts_by_start = np.ones(len(self.block_of), np.int64)
        counts_by_start[starts] = page_counts[:-1]
        return (
            trailing_window_max(counts_by_start, self.length)[self.places],
            page_counts[-1],
        )

    def _tokens(self) -> np.ndarray:
        path_codes = np.unique(self.paths, return_inverse=True)[1]
        tokens = path_codes[self.block_of] * (len(self.words.vocabulary) + 1)
        tokens[self.places] += self.words.codes + 1
        tokens[self.offsets[1:] - 1] = -1 - np.arange(len(path_codes))
        return tokens

    def _hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's start offset and a 64-bit hash that is stable across tiles."""
        word_bytes = self.words.vocabulary.cast(pa.binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
        stream = np.zeros(len(self.block_of) + self.length, np.uint64)
        stream[self.places] = word_hashes[self.words.codes]
        hashes = (self.paths.astype(np.uint64) * HASH_MULTIPLIER)[self.block_of]
        for shift in range(self.length):
            hashes += stream[shift : shift + len(hashes)]
            hashes *= HASH_MULTIPLIER
            hashes ^= hashes >> np.uint64(32)
        within_block = (
            np.arange(len(hashes)) + self.length < self.offsets[1:][self.block_of]
        )
        return np.flatnonzero(within_block), hashes[within_block].view(np.int64)


def shared_marks(bucket: pa.Table) -> Columns:
    """Filter each row from ``Runs.marked`` to the fingerprints that also occur in another row."""
    fingerprints, row_indices = _decompress_hashes(bucket)
    ordered = np.sort(fingerprints)
    is_shared = pc.is_in(
        fingerprints, pa.array(ordered[~run_start_mask(ordered)])
    ).to_numpy(zero_copy_only=False)
    matched_rows, compressed = _compress_hashes(
        row_indices[is_shared], fingerprints[is_shared]
    )
    return {
        **bucket.drop_columns("marks").take(matched_rows).to_pydict(),
        "marks": compressed,
    }


def add_up(bucket: pa.Table) -> Columns:
    """Return, per row from ``Runs.counted``, the global counts of its n-grams on multiple pages.

    Pages are disjoint across ``lot`` values. Rows sharing a ``lot`` come from duplicates of one
    page and are counted once.
    """
    rows = bucket.sort_by("lot").combine_chunks()
    ngrams, counts = (
        pc.list_flatten(rows[name]).to_numpy() for name in ("runs", "n_pages")
    )
    row_indices = pc.list_parent_indices(rows["runs"]).to_numpy()
    order = np.argsort(ngrams, kind="stable")
    is_group_start = run_start_mask(ngrams[order])
    is_first_in_lot = is_group_start | run_start_mask(
        rows["lot"].to_numpy()[row_indices[order]]
    )
    group_ids = np.cumsum(is_group_start) - 1
    totals = np.empty(len(ngrams), np.int64)
    totals[order] = np.bincount(group_ids, counts[order] * is_first_in_lot)[group_ids]
    is_shared = totals > 1
    matched_rows, lists = _group_runs_by_key(
        row_indices[is_shared], ngrams[is_shared], totals[is_shared]
    )
    return {**rows.drop_columns(list(lists)).take(matched_rows).to_pydict(), **lists}


def _compress_hashes(
    keys: np.ndarray, fingerprints: np.ndarray
) -> tuple[np.ndarray, list[bytes]]:
    """Group ascending fingerprints by the sorted keys, then delta-encode and compress each group.

    Deltas are byte-shuffled: low bytes come first, and high bytes, nearly all zero, come last.
    """
    compress = zstandard.ZstdCompressor(level=1).compress
    starts = np.flatnonzero(run_start_mask(keys))
    deltas = (
        np.diff(group, prepend=0).astype("<i8")
        for group in np.split(fingerprints, starts)[1:]
    )
    return keys[starts], [
        compress(group.view(np.uint8).reshape(-1, 8).T.tobytes()) for group in deltas
    ]


def _decompress_hashes(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the decompressed fingerprints of all rows and the row index of each."""
    decompress = zstandard.ZstdDecompressor().decompress
    byte_planes = (
        np.frombuffer(decompress(blob), np.uint8) for blob in rows["marks"].to_pylist()
    )
    groups = [
        planes.reshape(8, -1).T.copy().view("<i8").cumsum() for planes in byte_planes
    ]
    offsets = lengths_to_offsets([len(group) for group in groups])
    return np.concatenate([np.empty(0, np.int64), *groups]), offsets_to_parent_indices(
        offsets
    )


def _group_runs_by_key(
    keys: np.ndarray, ngrams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, Columns]:
    """Group n-grams and their counts into one list each per distinct key. Keys must be sorted."""
    starts = np.flatnonzero(run_start_mask(keys))
    offsets = np.append(starts, len(keys))
    return keys[starts], {
        "runs": pa.ListArray.from_arrays(offsets, ngrams),
        "n_pages": pa.ListArray.from_arrays(offsets, counts),
    }
