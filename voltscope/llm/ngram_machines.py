"""Linear support vector machines over hashed byte n-grams, with one-vs-one voting."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np

FEATURE_BITS = 14
N_FEATURES = 2**FEATURE_BITS
# Each mask takes an n-gram from a 32-bit word's low bytes. The multiplier is 2**32 / golden ratio.
NGRAM_MASKS = np.array([[0xFF], [0xFFFF], [0xFFFFFF], [0xFFFFFFFF]], np.uint32)
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
CHUNK_BYTES = 2**18
# Map digits and punctuation to spaces, since they carry little language signal.
LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)

SVM_COST = 1.0
MAX_EPOCHS = 12
TOLERANCE = 0.05
# A margin of 1, where the support vectors lie, maps to a confidence of 0.98.
MARGIN_SCALE = 4


class OneVsOneClassifier(NamedTuple):
    """Class labels and one weight row per class pair; a positive margin favours the first class."""

    rivals: tuple[str, ...]
    machines: np.ndarray

    def decide(self, vector: np.ndarray) -> tuple[str, float]:
        """Return the class with the most votes and a confidence based on its minimum margin.

        Ties are broken by the larger minimum margin, then by class order.
        """
        margins: dict[str, list[float]] = {label: [math.inf] for label in self.rivals}
        pair_margins = zip(
            combinations(self.rivals, 2), (self.machines @ vector).tolist(), strict=True
        )
        for (first, second), margin in pair_margins:
            margins[first].append(margin)
            margins[second].append(-margin)
        prediction = max(
            margins,
            key=lambda label: (sum(m > 0 for m in margins[label]), min(margins[label])),
        )
        return (
            prediction,
            (1 + math.tanh(MARGIN_SCALE * min(margins[prediction]) / 2)) / 2,
        )


def ngram_vector(text: str) -> np.ndarray:
    """Return a unit vector of square-rooted relative frequencies of hashed 1- to 4-byte n-grams."""
    letters = b" %s   " % text.lower().encode().translate(LETTERS_ONLY)
    windows = np.ndarray(len(letters) - 4, "<u4", letters, strides=1)
    counts = np.zeros(N_FEATURES, np.float32)
    for start in range(0, len(windows), CHUNK_BYTES):
        hashes = (windows[start : start + CHUNK_BYTES] & NGRAM_MASKS) * HASH_MULTIPLIER
        counts += np.bincount(
            hashes.ravel() >> (32 - FEATURE_BITS), minlength=N_FEATURES
        )
    return np.sqrt(counts / counts.sum())


def train_linear_svm(
    features: Sequence[np.ndarray], values: Sequence[np.ndarray], labels: np.ndarray
) -> np.ndarray:
    """Minimise hinge loss over sparse unit vectors using dual coordinate descent."""
    weights = np.zeros(N_FEATURES, np.float32)
    duals = [0.0] * len(labels)
    rng = np.random.default_rng(0)
    for _ in range(MAX_EPOCHS):
        max_delta = 0.0
        for i in rng.permutation(len(labels)).tolist():
            label = int(labels[i])
            margin_violation = 1 - label * float(weights.take(features[i]) @ values[i])
            delta = min(max(margin_violation, -duals[i]), SVM_COST - duals[i])
            if delta:
                duals[i] += delta
                weights[features[i]] += delta * label * values[i]
                max_delta = max(max_delta, abs(delta))
        if max_delta < TOLERANCE:
            break
    return weights
