"""Rabin-Karp fingerprints of parts of a sequence, for all parts at once.

A prefix polynomial over the sequence gives the fingerprint of any part as the
difference of two prefixes, shifted back by a power of the base.  All numbers are
unsigned and wrap at 64 bits.
"""

from __future__ import annotations

import functools

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
# Values hashed at once: few enough for the processor's cache.
_CHUNK = 1 << 16


@functools.lru_cache(maxsize=4)
def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def _first_powers(base: int, count: int) -> np.ndarray:
    """The powers 0 to ``count`` - 1, from a table that doubles in size when too short."""
    return _powers(base, max(_CHUNK, 1 << (count - 1).bit_length()))[:count]


def mixed(codes: np.ndarray) -> np.ndarray:
    """The same codes with every bit depending on all others."""
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return codes ^ (codes >> np.uint64(32))


def of_parts(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprints of ``values[start:end]`` for parts in ascending order."""
    found = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        origin = starts[first]
        stop = max(first + 1, int(np.searchsorted(ends, origin + _CHUNK, side="right")))
        low, high = starts[first:stop] - origin, ends[first:stop] - origin
        part = values[origin:origin + high[-1]].astype(np.uint64) + np.uint64(1)
        prefix = np.concatenate([np.zeros(1, np.uint64), np.cumsum(part * _first_powers(_BASE, len(part)))])
        found[first:stop] = (prefix[high] - prefix[low]) * _first_powers(_INVERSE, len(part))[low]
        first = stop
    return mixed(found)
