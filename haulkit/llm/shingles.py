"""Hashes of runs of words, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain
from zlib import crc32

import numpy as np

_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers so that every input bit changes every output bit (splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def window_hashes(texts: Sequence[list[bytes]], size: int, whole_short: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, text, position) of each run of ``size`` words.

    ``whole_short``: a text of fewer words, but at least one, gives one run of all its words.
    """
    counts = np.fromiter(map(len, texts), np.int64, len(texts))
    words = np.fromiter(map(crc32, chain.from_iterable(texts)), np.uint64, int(counts.sum()))
    words = mix(words + _STEP)
    owner = np.repeat(np.arange(len(texts)), counts)
    position = np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts)
    left = counts[owner] - position
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    hashes = np.zeros(len(words), np.uint64)
    for k in range(size):
        inside = np.where(left > k, padded[k:k + len(words)], np.uint64(0)) if whole_short else padded[k:k + len(words)]
        hashes = mix(hashes * _STEP + inside)
    at = left >= size
    if whole_short:
        at |= (position == 0) & (counts[owner] < size)
    return hashes[at], owner[at], position[at]
