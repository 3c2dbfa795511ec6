"""Vectorised hashing of whitespace-separated words."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: Bytes of text handled at once.
PIECE_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
SPACE = np.zeros(256, dtype=bool)
SPACE[list(b" \t\n\v\f\r")] = True


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    def series(base: int) -> np.ndarray:
        out = np.full(size, base, dtype=np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)
    return series(BASE), series(pow(BASE, -1, 1 << 64))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words in an array of bytes."""
    edges = np.diff(np.concatenate(([True], SPACE[data], [True])).astype(np.int8))
    return np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)


def range_hasher(array: np.ndarray):
    """A function of (starts, ends) that hashes those ranges of an array of bytes to 64 bits each."""
    up, down = _powers(1 << max(len(array), 1 << 16).bit_length())
    sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum((array + np.uint64(1)) * up[:len(array)])))

    def hashes(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))

    return hashes


def word_hashes(data: bytes) -> np.ndarray:
    """A 64-bit hash of each word."""
    array = np.frombuffer(data, dtype=np.uint8)
    return range_hasher(array)(*word_bounds(array))


def pieces(data: bytes, size: int = PIECE_BYTES):
    """Cut ``data`` at white space into pieces of about ``size`` bytes."""
    start = 0
    while start < len(data):
        end = start + size
        while end < len(data) and not SPACE[data[end]]:
            end += 1
        yield data[start:end]
        start = end
