"""64-bit hashing and lookups on whole arrays, for code that runs inside tasks."""

from __future__ import annotations

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)
MIN_DIRECTORY_BITS = 16


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers. Different inputs always give different outputs."""
    values = values.view(np.uint64)
    mixed = (values ^ (values >> 30)) * FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def changes(*columns: np.ndarray) -> np.ndarray:
    """Marks the first position and those at which any of the columns differs from the position before."""
    marks = np.zeros(len(columns[0]), bool)
    marks[:1] = True
    for column in columns:
        marks[1:] |= column[1:] != column[:-1]
    return marks


def first_occurrences(keys: np.ndarray) -> np.ndarray:
    """For each position, the first position that has the same key."""
    order = np.argsort(keys)
    starts = np.flatnonzero(changes(keys[order]))
    firsts = np.empty_like(order)
    firsts[order] = np.repeat(
        np.minimum.reduceat(order, starts), np.diff(starts, append=len(keys))
    )
    return firsts


class HashArray:
    """A read-only map from distinct 64-bit keys to numbers, stored as a sorted array of their hashes.

    The hashes are uniform, so a directory of their leading bits leads to within a step or two of any of them.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray, missing: float):
        hashes = mix64(keys)
        order = np.argsort(hashes)
        bits = max(MIN_DIRECTORY_BITS, len(keys).bit_length())
        self._shift = 64 - bits
        self._hashes = np.append(hashes[order], np.uint64(np.iinfo(np.uint64).max))
        self._values = np.append(values[order], values.dtype.type(missing))
        prefixes = np.arange(1 << bits, dtype=np.uint64) << self._shift
        self._directory = np.searchsorted(self._hashes, prefixes).astype(np.int32)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        hashes = mix64(keys)
        places = self._directory.take((hashes >> self._shift).view(np.int64)).astype(
            np.intp
        )
        behind = np.flatnonzero(self._hashes.take(places) < hashes)
        while len(behind):
            places[behind] += 1
            behind = behind[self._hashes.take(places[behind]) < hashes[behind]]
        places[self._hashes.take(places) != hashes] = -1
        return self._values.take(places)
