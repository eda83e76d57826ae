"""HyperMinHash sketches (Yu and Weber, 2017) over the word shingles of texts.

The leading bits of a shingle's hash select a bucket. Each bucket's 16-bit register encodes its minimum remainder like
a floating-point number: the leading-zero count plus the ten bits after the first set bit. Zero marks an empty bucket.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nearmark.llm.hashing import GOLDEN_GAMMA, changes, mix64
from nearmark.llm.words import Words, sequence_hashes

BUCKET_BITS = 8
NUM_BUCKETS = 1 << BUCKET_BITS
REMAINDER_BITS = 52
MANTISSA_BITS = 10
# The similarity estimate prunes a pair only if it is at least this many standard errors below the threshold.
STANDARD_ERRORS = 6.5


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``shingle_size``-word shingles, after ASCII lowercasing.

    A text with fewer words produces a single shingle containing all of them. A text with no words produces none.
    """
    words = Words.of(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    shingle_hashes = sequence_hashes(word_hashes, shingle_size)
    hash_sets = []
    for end, word_count in zip(words.counts.cumsum().tolist(), words.counts.tolist()):
        if word_count < shingle_size:
            hash_sets.append(
                sequence_hashes(word_hashes[end - word_count : end], max(word_count, 1))
            )
        else:
            sorted_hashes = np.sort(
                shingle_hashes[end - word_count : end - shingle_size + 1]
            )
            hash_sets.append(sorted_hashes[changes(sorted_hashes)])
    return hash_sets


def compute_sketches(hash_sets: list[np.ndarray]) -> np.ndarray:
    """Return a sketch matrix with one row of registers per set of shingle hashes."""
    hashes = np.concatenate(hash_sets)
    sentinel = 1 << REMAINDER_BITS
    row_offsets = np.repeat(
        np.arange(len(hash_sets)) * NUM_BUCKETS,
        [len(shingles) for shingles in hash_sets],
    )
    minima = np.full(len(hash_sets) * NUM_BUCKETS, sentinel, np.uint64)
    np.minimum.at(
        minima,
        row_offsets + (hashes >> 64 - BUCKET_BITS).view(np.int64),
        hashes & np.uint64(sentinel - 1) | 1,
    )
    fractions, exponents = np.frexp(minima.astype(np.float64))
    mantissas = ((2 * fractions - 1) * (1 << MANTISSA_BITS)).astype(np.uint16)
    first_set_bits = (REMAINDER_BITS + 1 - exponents).astype(np.uint16)
    return ((first_set_bits << MANTISSA_BITS) | mantissas).reshape(
        len(hash_sets), NUM_BUCKETS
    )


@dataclass(frozen=True)
class SketchComparison:
    """Statistics for one sketch compared with several others: set sizes and non-empty and differing bucket counts."""

    size: int
    sizes: np.ndarray
    in_either: np.ndarray
    in_both: np.ndarray
    differing: np.ndarray

    @classmethod
    def of(
        cls,
        registers: np.ndarray,
        size: int,
        other_registers: np.ndarray,
        sizes: np.ndarray,
    ) -> SketchComparison:
        def popcount(bits: np.ndarray) -> np.ndarray:
            return np.bitwise_count(bits.view(np.uint64)).sum(axis=1, dtype=np.int64)

        filled = np.packbits(registers > 0)
        other_filled = np.packbits(other_registers > 0, axis=1)
        differing = np.packbits(other_registers != registers, axis=1)
        return cls(
            size,
            sizes,
            popcount(filled | other_filled),
            popcount(filled & other_filled),
            popcount(differing),
        )

    def jaccard(self) -> np.ndarray:
        """Estimate Jaccard similarity as the fraction of non-empty buckets that match, corrected for collisions."""
        collision_prob = (
            self.size
            * self.sizes
            / (self.size + self.sizes) ** 2
            / (2 * math.log(2) * (1 << MANTISSA_BITS))
        )
        matches = (self.in_either - self.differing - collision_prob * self.in_both) / (
            1 - collision_prob
        )
        return np.maximum(matches, 0) / self.in_either

    def may_reach(self, threshold: float) -> np.ndarray:
        """Return a mask of the candidate pairs that may reach ``threshold`` and need an exact comparison.

        Each differing bucket also implies a shingle that is in only one of the two sets. This gives a tight upper
        bound on the similarity of short texts, for which the estimate is noisy.
        """
        margin = (
            STANDARD_ERRORS * np.sqrt(threshold * (1 - threshold) / self.in_either)
            + 1 / self.in_either
        )
        total_size = self.size + self.sizes
        upper_bound = (total_size - self.differing) / (total_size + self.differing)
        return (self.jaccard() >= threshold - margin) & (upper_bound >= threshold)


class LshBanding:
    """Splits registers into the longest LSH bands that stay within ``false_negative_rate`` at ``threshold``."""

    def __init__(self, threshold: float, false_negative_rate: float):
        def bands_needed(length: int) -> int:
            return (
                1
                if threshold == 1
                else math.ceil(
                    math.log(false_negative_rate) / math.log1p(-(threshold**length))
                )
            )

        if bands_needed(1) > NUM_BUCKETS:
            raise ValueError(
                f"{NUM_BUCKETS} registers cannot find pairs of similarity {threshold} reliably"
            )
        self.length = 1
        while (self.length + 1) * bands_needed(self.length + 1) <= NUM_BUCKETS:
            self.length += 1
        self.bands = bands_needed(self.length)
        self._lenders = np.argsort(
            mix64(np.arange(NUM_BUCKETS * NUM_BUCKETS)).reshape(
                NUM_BUCKETS, NUM_BUCKETS
            ),
            axis=0,
        )

    def keys(self, registers: np.ndarray) -> np.ndarray:
        """Return the hash of each band of each non-empty sketch.

        Sketches are densified first: each empty bucket copies the first non-empty bucket in its own fixed random
        probe order, so registers match about as often for short texts as for long texts of the same similarity.
        """
        densified = registers[:, : self.bands * self.length].astype(np.int64)
        rows, buckets = np.nonzero(densified == 0)
        for probe_buckets in self._lenders:
            if not len(rows):
                break
            probed_values = registers[rows, probe_buckets[buckets]]
            hits = np.flatnonzero(probed_values)
            densified[rows[hits], buckets[hits]] = probed_values[hits] | (
                probe_buckets[buckets[hits]] + 1 << 16
            )
            rows = rows[probed_values == 0]
            buckets = buckets[probed_values == 0]
        band_keys = np.arange(1, self.bands + 1, dtype=np.uint64) * GOLDEN_GAMMA
        for offset in range(self.length):
            band_keys = mix64(
                band_keys + densified[:, offset :: self.length].astype(np.uint64)
            )
        return band_keys
