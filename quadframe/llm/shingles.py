"""Hashes of words and of runs of words, equal on every machine."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

_ODD = np.array([0x9E3779B97F4A7C15], np.uint64)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every ``length`` consecutive words, in order."""
    n = max(len(words) - length + 1, 0)
    runs = np.zeros(n, np.uint64)
    for i in range(length):
        runs = runs * _ODD + words[i:i + n]
    runs ^= runs >> np.uint64(29)
    runs *= np.uint64(0xBF58476D1CE4E5B9)
    runs ^= runs >> np.uint64(32)
    return runs
