"""Suffix array construction and repeated substring detection over token streams."""

from __future__ import annotations

import numpy as np

from voltscope.llm.batches import run_start_mask, sorted_unique


def suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order.

    Uses prefix doubling, and each round sorts only the suffixes that are still tied.
    """
    n = len(tokens)
    order = np.arange(n)
    rank = np.zeros(n + 1, np.int64)
    tied, keys, prefix_len = np.arange(n), tokens, 1
    while len(tied):
        key_order = np.argsort(keys)
        order[tied] = order[tied][key_order]
        is_run_start = run_start_mask(keys[key_order])
        rank[order[tied]] = np.maximum.accumulate(np.where(is_run_start, tied + 1, 0))
        tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
        starts = order[tied]
        keys = rank[starts] * (n + 1) + rank[np.minimum(starts + prefix_len, n)]
        prefix_len *= 2
    return order


def max_owner_counts(
    tokens: np.ndarray, owners: np.ndarray, min_length: int
) -> np.ndarray:
    """Return the maximum owner count among the ``min_length``-grams covering each token."""
    return trailing_window_max(
        ngram_owner_counts(tokens, owners, min_length), min_length
    )


def ngram_owner_counts(
    tokens: np.ndarray, owners: np.ndarray, min_length: int
) -> np.ndarray:
    """Count the distinct owners of the ``min_length``-gram starting at each token.

    Suffixes with a common prefix are adjacent in the suffix array, so each repeated n-gram forms
    one contiguous interval. The stream must end with a unique sentinel token.
    """
    order = suffix_array(tokens)
    matching_ranks = np.arange(1, len(tokens))
    for shift in range(min_length):
        is_equal = (
            tokens[order[matching_ranks] + shift]
            == tokens[order[matching_ranks - 1] + shift]
        )
        matching_ranks = matching_ranks[is_equal]
    is_interval_start = np.ones(len(tokens), dtype=bool)
    is_interval_start[matching_ranks] = False
    interval_ids = np.cumsum(is_interval_start) - 1

    owner_counts = np.empty(len(tokens), np.int64)
    owner_counts[order] = count_distinct_per_group(interval_ids, owners[order])[
        interval_ids
    ]
    return owner_counts


def trailing_window_max(counts: np.ndarray, window_size: int) -> np.ndarray:
    """Return the maximum count over the ``window_size`` positions ending at each token."""
    window_max = counts.copy()
    for shift in range(1, window_size):
        np.maximum(window_max[shift:], counts[:-shift], out=window_max[shift:])
    return window_max


def count_distinct_per_group(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Count the distinct values in each group. Groups and values must be zero-based integer ids."""
    n_values = values.max(initial=0) + 1
    return np.bincount(sorted_unique(groups * n_values + values) // n_values)
