"""Hashes of the character n-grams of a text, computed on whole arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BLOCK = 1 << 18


def gram_hashes(text: str | None, orders: tuple[int, ...]) -> Iterator[np.ndarray]:
    """64-bit hashes of the n-grams of the lower-cased text between two spaces.

    They come in blocks that together cover the whole text, so memory stays
    bounded for very long ones. An empty or null text is two spaces.
    """
    points = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "replace"), np.uint32)
    for at in range(0, len(points), BLOCK):
        part = points[at : at + BLOCK + max(orders) - 1].astype(np.uint64)
        for order in orders:
            n = min(BLOCK, len(part) - order + 1)
            if n > 0:
                h = np.full(n, order, np.uint64)
                for j in range(order):
                    h *= np.uint64(0x9E3779B97F4A7C15)
                    h += part[j : j + n]
                h *= np.uint64(0xC2B2AE3D27D4EB4F)
                h ^= h >> np.uint64(32)
                yield h
