"""A minimal perfect hash (Limasset, Rizk, Chikhi and Peterlongo, 2017) that maps n keys to the slots 0 to n - 1."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from nearmark.llm.hashing import mix64

ABSENT = -1
WORD_BITS = 64
BITS_PER_KEY = 2
# Each layer assigns slots to about 60% of the remaining keys.
MAX_LAYERS = 100


def _bits(keys: np.ndarray, seed: int, n_words: int) -> np.ndarray:
    hashes = mix64(mix64(keys[:, 0] + np.uint64(seed)) ^ keys[:, 1])
    return (hashes % np.uint64(WORD_BITS * n_words)).view(np.int64)


@dataclass(frozen=True)
class _Layer:
    """A bit array with one set bit per collision-free key.

    A key's slot is the rank of its bit: the number of set bits before it, across all layers.
    """

    seed: int
    words: np.ndarray
    slots_before: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, seed: int, first_slot: int) -> _Layer:
        n_words = -(-BITS_PER_KEY * len(keys) // WORD_BITS)
        has_single_key = (
            np.bincount(_bits(keys, seed, n_words), minlength=WORD_BITS * n_words) == 1
        )
        words = np.packbits(has_single_key, bitorder="little").view("<u8")
        popcounts = np.bitwise_count(words).astype(np.int64)
        return cls(seed, words, first_slot + popcounts.cumsum() - popcounts)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        word_index, bit_offset = np.divmod(
            _bits(keys, self.seed, len(self.words)), WORD_BITS
        )
        bit_mask = np.uint64(1) << bit_offset.view(np.uint64)
        ranks = self.slots_before[word_index] + np.bitwise_count(
            self.words[word_index] & (bit_mask - 1)
        )
        return np.where(self.words[word_index] & bit_mask, ranks, ABSENT)


class PerfectHash:
    """Maps distinct 128-bit keys, given as rows of two uint64 halves, to unique slots."""

    def __init__(self, keys: np.ndarray):
        self._layers: list[_Layer] = []
        self._keys = np.empty_like(keys)
        remaining = keys
        while len(remaining):
            if len(self._layers) == MAX_LAYERS:
                raise ValueError("The keys of a perfect hash must be distinct")
            self._layers.append(
                _Layer.of(remaining, len(self._layers), len(keys) - len(remaining))
            )
            slots = self._layers[-1].slots(remaining)
            self._keys[slots[slots != ABSENT]] = remaining[slots != ABSENT]
            remaining = remaining[slots == ABSENT]

    def __len__(self) -> int:
        return len(self._keys)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot, verified against the stored key, or ``ABSENT`` for an unknown key."""
        slots = np.full(len(keys), ABSENT)
        remaining = np.arange(len(keys))
        for layer in self._layers:
            slots[remaining] = layer.slots(keys[remaining])
            remaining = remaining[slots[remaining] == ABSENT]
        hits = np.flatnonzero(slots != ABSENT)
        slots[hits[(self._keys[slots[hits]] != keys[hits]).any(axis=1)]] = ABSENT
        return slots
