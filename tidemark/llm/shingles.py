"""Hashes of words and of windows of consecutive words."""

from __future__ import annotations

import numpy as np
import xxhash

# Odd constants, one per place in a window, and the two of the final mix.
PLACE = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD],
                 np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits; different values stay different."""
    x = (x ^ (x >> np.uint64(32))) * PLACE[3]
    x = (x ^ (x >> np.uint64(29))) * PLACE[0]
    return x ^ (x >> np.uint64(32))


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash per window of ``size`` words; of fewer words, one for the whole sequence; of none, none."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    count = len(hashes) - size + 1
    total = np.full(count, size, np.uint64)
    for place in range(size):
        total += hashes[place:place + count] * PLACE[place]
    return mix(total)
