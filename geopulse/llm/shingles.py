"""Word-shingle sets of texts and their tensored minhash sketches."""

from __future__ import annotations

import numpy as np
import xxhash

WORDS = 5
# Two collections of SIDE keys, each key made of HASHES minhash values. Tables
# are keyed by one key from either side, so SIDE ** 2 tables need only
# 2 * SIDE * HASHES minhash values.
SIDE = 16
HASHES = 3

ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64-bit result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles of ``WORDS`` words.

    A-Z is lower-cased and words end at ASCII white space. A text with fewer
    words is one shingle; null and a text without words have none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(WORDS, len(words))
    rolled = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        rolled = rolled * ODD + hashes[i : len(words) - width + 1 + i]
    return np.unique(_mix(rolled))


_SEEDS = _mix(np.arange(1, 2 * SIDE * HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def sketch(sets: list[np.ndarray]) -> np.ndarray:
    """The 2 * SIDE keys of every non-empty set, one row per set."""
    flat = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    least = np.stack([np.minimum.reduceat((flat ^ (seed >> np.uint64(7))) * seed, starts) for seed in _SEEDS], axis=1)
    keys = np.zeros((len(sets), 2 * SIDE), np.uint64)
    for i in range(HASHES):
        keys = _mix(keys + least[:, i :: HASHES])
    return keys


def table_keys(keys: np.ndarray) -> np.ndarray:
    """The keys of all SIDE ** 2 tables from the rows of ``sketch``."""
    first, second = keys[:, :SIDE], keys[:, SIDE:]
    paired = _mix(first[:, :, None] * ODD + second[:, None, :])
    return _mix(paired + np.arange(SIDE * SIDE, dtype=np.uint64).reshape(SIDE, SIDE)).reshape(len(keys), -1)
