"""Hashes of all word n-grams of a text at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    both = []
    for base in (BASE, INVERSE):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps))
    return both[0], both[1]


def ngram_hashes(words: list[bytes], n: int) -> np.ndarray:
    """64-bit hashes of the runs of ``n`` consecutive words, in order.

    One polynomial over the bytes of the text gives every run's hash as a
    difference of two prefix sums, whatever ``n`` is. Fewer words than ``n``
    give no hashes.
    """
    if len(words) < n:
        return np.zeros(0, np.uint64)
    data = np.frombuffer(b" ".join(words), np.uint8)
    size = 1 << max(16, int(len(data)).bit_length())
    powers, inverses = _powers(size)
    gaps = np.flatnonzero(data == 32)
    starts, ends = np.append(0, gaps + 1), np.append(gaps, len(data))
    sums = np.append(np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:len(data)]))
    starts, ends = starts[:len(starts) - n + 1], ends[n - 1:]
    hashes = (sums[ends] - sums[starts]) * inverses[starts]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(29)
    return hashes
