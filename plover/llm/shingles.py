"""Hashed word shingles of texts as sorted arrays."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: Whether a code point belongs to words, as letters and digits do.
IN_WORDS = np.array([chr(c).isalnum() for c in range(0x110000)])
_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2 to the 64."""
    return tuple(np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, x, np.uint64)])) for x in (_ODD, _ODD_INVERSE))


def mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """64-bit hashes of the lower-cased words of a text, in order."""
    raw = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    inside = np.concatenate([[False], IN_WORDS[raw], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    powers, inverse = _powers(1 << max(16, len(raw).bit_length()))
    sums = np.concatenate([[np.uint64(0)], np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * powers[: len(raw)])])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def shingle_set(text: str | None, words: int = 5) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words; a shorter text is one shingle, one without words has none."""
    w = word_hashes(text)
    size = min(words, len(w))
    if not size:
        return w
    h = np.full(len(w) - size + 1, size, np.uint64)
    for j in range(size):
        h = h * _ODD + w[j : len(w) - size + 1 + j]
    return np.unique(mix(h))
