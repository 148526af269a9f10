"""Hashes of words and of runs of words, computed for a whole text at once."""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.default_rng(20)
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_PLACE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_SPACE = np.zeros(256, np.int8)
_SPACE[[32, 9, 10, 11, 12, 13]] = 1

#: An odd number and its inverse modulo 2**64.
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 2**64)


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


_POWERS = {base: _powers(base, 1 << 17) for base in (_STEP, _BACK)}


def _powers_of(base: int, count: int) -> np.ndarray:
    """The first powers of an odd number; those of very long texts are not kept."""
    known = _POWERS[base]
    return known[:count] if count <= len(known) else _powers(base, count)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (the splitmix64 finaliser)."""
    x = x.copy()
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word, a maximal run without ASCII white space.

    A word's hash is a polynomial in its bytes, taken from running sums over
    the whole text and moved to the word's start.
    """
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    if not len(data):
        return np.zeros(0, np.uint64)
    borders = np.flatnonzero(np.diff(_SPACE.take(data), prepend=1, append=1))
    starts, ends = borders[::2], borders[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE.take(data) * _powers_of(_STEP, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers_of(_BACK, len(data))[starts])


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` consecutive words; none if there are fewer."""
    count = len(words) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for i in range(length):
        total += words[i : i + count] * _PLACE[i]
    return mix(total)
