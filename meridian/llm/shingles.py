"""Hashes of a text's words and word runs, computed for the whole text at once with numpy."""

from __future__ import annotations

import numpy as np

SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: A random number for every byte, and an odd factor with its inverse modulo 2**64.
BYTE_VALUES = np.random.default_rng(1).integers(0, 2**64, 256, np.uint64)
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 2**64)

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(name: str, base: int, size: int) -> np.ndarray:
    """The first powers of ``base`` modulo 2**64, kept for the next text."""
    known = _powers[name]
    if len(known) < size:
        size = max(size, 1 << 16)
        known = np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, base, np.uint64)]), dtype=np.uint64)
        _powers[name] = known if size <= 1 << 20 else _powers[name]
    return known[:]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread differences over all 64 bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(text: bytes | memoryview) -> np.ndarray:
    """A 64-bit hash of each word of a UTF-8 text, with A-Z in lower case.

    Words are what lies between white space (space and tab to carriage return).
    """
    data = np.frombuffer(text, np.uint8)
    if not len(data):
        return np.zeros(0, np.uint64)
    edges = np.flatnonzero(np.diff(SPACE[data].astype(np.int8), prepend=1, append=1))
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[LOWER[data]] * _power("up", FACTOR, len(data))[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _power("down", INVERSE, len(data))[starts])


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted, distinct hashes of all runs of ``size`` words; a shorter text is one run."""
    if not len(words):
        return words
    runs = np.full(max(len(words) - size + 1, 1), min(len(words), size), np.uint64)
    for place in range(min(len(words), size)):
        runs = mixed(runs * np.uint64(FACTOR) + words[place : place + len(runs)])
    return np.unique(runs)
