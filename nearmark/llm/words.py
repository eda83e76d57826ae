"""Vectorized tokenization of text batches into arrays of word offsets and hashes, for use on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nearmark.functions.arrow import concat_binary_values, positions_in_runs, split_runs
from nearmark.llm.hashing import GOLDEN_GAMMA, changes, mix64

CHUNK_BYTES = 1 << 19
LANE_BYTES = 8
LANE_MASKS = np.array(
    [(1 << 8 * length) - 1 for length in range(LANE_BYTES + 1)], np.uint64
)


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy().astype(np.int64)


def as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of about ``size`` bytes of ``column``, to limit memory use."""
    for batch in batches:
        lengths = byte_lengths(batch[column])
        yield from split_runs(batch, changes((lengths.cumsum() - lengths) // size))


def concat_bytes(
    texts: pa.Array, before: bytes = b"", after: bytes = b""
) -> np.ndarray:
    """Concatenate all texts into one byte array, wrapping each text in ``before`` and ``after``."""
    binary_type = pa.large_binary()
    prefix, suffix, separator = (
        pa.scalar(value, binary_type) for value in (before, after, b"")
    )
    return concat_binary_values(
        pc.binary_join_element_wise(prefix, texts.cast(binary_type), suffix, separator)
    )


def uint64_lanes(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 that starts at each byte offset, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(LANE_BYTES, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def sum_by_text(
    values: np.ndarray, counts: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum ``values`` per text, where ``counts`` gives the number of consecutive values in each text."""
    sums = np.zeros(len(counts), dtype)
    non_empty = counts > 0
    sums[non_empty] = np.add.reduceat(
        values, (counts.cumsum() - counts)[non_empty], dtype=dtype
    )
    return sums


def is_not_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace (space, or tab through carriage return)."""
    return (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)


@dataclass(frozen=True)
class Words:
    """Words as byte ranges into ``data``, the newline-terminated texts; ``counts`` holds each text's word count."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        is_word_byte: Callable[[np.ndarray], np.ndarray] = is_not_space,
    ) -> Words:
        """Tokenize non-null texts into runs of bytes for which ``is_word_byte`` is true."""
        data = concat_bytes(texts, after=b"\n")
        boundaries = np.flatnonzero(np.diff(is_word_byte(data), prepend=False))
        starts = boundaries[0::2].copy()
        counts = np.diff(
            np.searchsorted(starts, (byte_lengths(texts) + 1).cumsum()), prepend=0
        )
        return cls(data, starts, boundaries[1::2] - starts, counts)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        lanes = uint64_lanes(self.data)
        hashes = mix64(
            lanes[self.starts] & LANE_MASKS[np.minimum(self.lengths, LANE_BYTES)]
        )
        long_idx = np.flatnonzero(self.lengths > LANE_BYTES)
        n_extra_lanes = (self.lengths[long_idx] - 1) // LANE_BYTES
        word_idx = np.repeat(long_idx, n_extra_lanes)
        offset = (positions_in_runs(n_extra_lanes) + 1) * LANE_BYTES
        extra_lanes = (
            lanes[self.starts[word_idx] + offset]
            & LANE_MASKS[np.minimum(self.lengths[word_idx] - offset, LANE_BYTES)]
        )
        hashes[long_idx] += sum_by_text(
            mix64(mix64(extra_lanes) + offset.view(np.uint64)), n_extra_lanes, np.uint64
        )
        return hashes + self.lengths.view(np.uint64) * GOLDEN_GAMMA

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, position in the text and first word index of each n-gram of ``width`` words."""
        n_windows = np.maximum(self.counts - width + 1, 0)
        positions = positions_in_runs(n_windows)
        first_word_idx = (
            np.repeat(self.counts.cumsum() - self.counts, n_windows) + positions
        )
        return (
            np.repeat(np.arange(len(n_windows)), n_windows),
            positions,
            first_word_idx,
        )


def sequence_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the hash of each n-gram of ``width`` words, indexed by its first word."""
    count = max(len(word_hashes) - width + 1, 0)
    hashes = word_hashes[:count].copy()
    for offset in range(1, width):
        hashes *= GOLDEN_GAMMA
        hashes += word_hashes[offset : offset + count]
    return mix64(hashes)
