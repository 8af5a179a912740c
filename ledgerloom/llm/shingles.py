"""Hashes of word shingles, computed for whole columns of text at once.

Words are runs of bytes other than white space, with A-Z in lower case.  A text's
shingles are its runs of five words; a text with fewer words has one shingle, the
whole sequence.  64-bit hashes stand for shingles.
"""

from __future__ import annotations

import functools

import numpy as np

WIDTH = 5
WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
_RNG = np.random.default_rng(5)
BYTE_VALUE = _RNG.integers(0, 1 << 64, 256, dtype=np.uint64)
BYTE_VALUE[ord("A"):ord("Z") + 1] = BYTE_VALUE[ord("a"):ord("z") + 1]
BASE = 0x9E3779B97F4A7C15
PLACE_VALUE = _RNG.integers(0, 1 << 64, WIDTH, dtype=np.uint64) | np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole number."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@functools.lru_cache(maxsize=2)
def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def word_hashes(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = WHITE) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word, and the bounds of each row's words; ``between`` marks the bytes that part words."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~between[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    starts = np.flatnonzero(inside & (first[:-1] | np.append(True, ~inside[:-1])))
    ends = np.flatnonzero(inside & (first[1:] | np.append(~inside[1:], True))) + 1
    size = 1 << int(len(data)).bit_length()  # few different lengths, so that powers are reused
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUE[data] * _powers(BASE, size)[:len(data)], out=sums[1:])
    inverse = _powers(pow(BASE, -1, 1 << 64), size)
    hashes = (sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64)
    return mixed(hashes), np.searchsorted(starts, offsets)


def shingle_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all shingles in order, repeats included, and the bounds of each row's."""
    words, bounds = word_hashes(data, offsets)
    count = np.diff(bounds)
    if not len(words):
        return words, np.zeros(len(offsets), np.int64)
    padded = np.append(words, np.zeros(WIDTH, np.uint64))
    hashes = sum(padded[k:k + len(words)] * PLACE_VALUE[k] for k in range(WIDTH))
    row = np.flatnonzero((count > 0) & (count < WIDTH))
    at = bounds[:-1][row]
    hashes[at] = sum(np.where(k < count[row], padded[at + k], np.uint64(0)) * PLACE_VALUE[k] for k in range(WIDTH))
    number = np.where(count >= WIDTH, count - WIDTH + 1, (count > 0).astype(np.int64))
    ends = np.cumsum(number)
    chosen = np.arange(ends[-1]) + np.repeat(bounds[:-1] - (ends - number), number)
    return mixed(hashes[chosen]), np.append(0, ends)


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The sorted distinct shingles of each row."""
    hashes, bounds = shingle_hashes(data, offsets)
    return [distinct(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
