"""Binary fuse filter (Graf and Lemire, 2022): a static set with about 9 bits per key and 1/256 false positive rate."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import count

import numpy as np

from nearmark.llm.hashing import mix64

ARITY = 3
MAX_SEGMENT_BITS = 18


@dataclass(frozen=True)
class FuseFilter:
    """Maps each key to one slot in each of three consecutive segments. The XOR of those slots is its fingerprint."""

    seed: int
    segment_length: int
    slots: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> FuseFilter:
        """Build a filter from 64-bit ``keys``, retrying with successive seeds until hypergraph peeling succeeds."""
        keys = np.unique(keys)
        # Segment length and size factor follow the paper's formulas for arity 3.
        size = max(len(keys), 2)
        segment_length = 1 << min(MAX_SEGMENT_BITS, int(math.log(size, 3.33) + 2.25))
        num_segments = max(
            ARITY,
            math.ceil(
                size * max(1.125, 0.875 + 0.25 * math.log(1e6, size)) / segment_length
            ),
        )
        attempts = (
            cls(seed, segment_length, np.zeros(num_segments * segment_length, np.uint8))
            for seed in count()
        )
        return next(attempt for attempt in attempts if attempt._fill(keys))

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Test each key for membership. False positives are rare, and there are no false negatives."""
        slot_indices, fingerprints = self._locate(keys)
        return np.bitwise_xor.reduce(self.slots[slot_indices], axis=1) == fingerprints

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = mix64(mix64(keys) + np.uint64(self.seed))
        first_segment = (hashes >> 32) * np.uint64(
            len(self.slots) // self.segment_length - ARITY + 1
        ) >> 32
        segment_offsets = np.arange(ARITY, dtype=np.uint64)
        slot_offsets = (
            mix64(hashes)[:, None] >> segment_offsets * MAX_SEGMENT_BITS
        ) & np.uint64(self.segment_length - 1)
        slot_indices = (first_segment[:, None] + segment_offsets) * np.uint64(
            self.segment_length
        ) + slot_offsets
        return slot_indices.view(np.int64), hashes.astype(np.uint8)

    def _fill(self, keys: np.ndarray) -> bool:
        """Peel keys with a singleton slot in rounds, then assign those slots in reverse. Return False on failure."""
        slot_indices, fingerprints = self._locate(keys)
        key_counts = np.bincount(slot_indices.ravel(), minlength=len(self.slots))
        key_index_sums = np.zeros(len(self.slots), np.int64)
        np.add.at(
            key_index_sums, slot_indices.ravel(), np.repeat(np.arange(len(keys)), ARITY)
        )
        rounds = []
        singleton_slots = np.flatnonzero(key_counts == 1)
        while len(singleton_slots):
            peeled, first_indices = np.unique(
                key_index_sums[singleton_slots], return_index=True
            )
            rounds.append((peeled, singleton_slots[first_indices]))
            affected_slots = slot_indices[peeled].ravel()
            np.subtract.at(key_counts, affected_slots, 1)
            np.subtract.at(key_index_sums, affected_slots, np.repeat(peeled, ARITY))
            singleton_slots = affected_slots[key_counts[affected_slots] == 1]
        if key_counts.any():
            return False
        for peeled, target_slots in reversed(rounds):
            self.slots[target_slots] = fingerprints[peeled] ^ np.bitwise_xor.reduce(
                self.slots[slot_indices[peeled]], axis=1
            )
        return True
