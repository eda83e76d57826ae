"""Pre-tokenize texts into the pieces that a byte-level BPE encodes separately."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import regex

from nearmark.functions.arrow import concat_binary_values, to_binary_array
from nearmark.llm.hashing import changes
from nearmark.llm.words import LANE_MASKS, byte_lengths, uint64_lanes

# The pre-tokenization pattern of GPT-2 style vocabularies, and the contractions that it matches first.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
OTHER, LETTER, NUMBER, WHITE = range(4)


class PatternSplitter:
    """Splits texts into the matches of an arbitrary regular expression."""

    def __init__(self, pattern: str):
        self._pattern = regex.compile(pattern)

    def split(self, texts: pa.Array) -> pa.ListArray:
        pieces = [
            [match[0] for match in self._pattern.finditer(text) if match[0]]
            for text in texts.to_pylist()
        ]
        return pa.array(pieces, pa.list_(pa.binary()))


class ClassSplitter:
    """A much faster, vectorized equivalent of matching ``SPLIT_PATTERN``, based on each byte's character class."""

    def __init__(self) -> None:
        characters = "".join(map(chr, range(sys.maxunicode + 1)))
        self._class_of_character = np.full(len(characters), OTHER, np.uint8)
        for char_class, pattern in (
            (LETTER, r"\p{L}+"),
            (NUMBER, r"\p{N}+"),
            (WHITE, r"\s+"),
        ):
            for match in regex.finditer(pattern, characters):
                self._class_of_character[slice(*match.span())] = char_class

    def _classes(self, data: np.ndarray) -> np.ndarray:
        classes = self._class_of_character[:256][data]
        non_ascii = np.flatnonzero(data >= 0x80)
        codepoints = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        classes[non_ascii] = np.repeat(
            self._class_of_character[codepoints],
            2 + (codepoints >= 0x800) + (codepoints >= 0x10000),
        )
        return classes

    def split(self, texts: pa.Array) -> pa.ListArray:
        data = concat_binary_values(texts)
        ends = byte_lengths(texts).cumsum()
        classes = self._classes(data)
        is_text_boundary = np.zeros(len(data) + 1, bool)
        is_text_boundary[ends] = True
        is_start = np.append(changes(classes), True) | is_text_boundary

        # Split off the last whitespace character before non-whitespace. If it is a space, it prefixes the next piece.
        last_whitespace = np.flatnonzero(
            (classes == WHITE) & is_start[1:] & ~is_text_boundary[1:]
        )
        is_start[last_whitespace[data[last_whitespace] == ord(" ")] + 1] = False
        while np.any(is_continuation_byte := data[last_whitespace] & 0xC0 == 0x80):
            last_whitespace -= is_continuation_byte
        is_start[last_whitespace] = True

        # A contraction at the start of a piece becomes a piece of its own.
        apostrophes = np.flatnonzero(is_start[:-1] & (data == ord("'")))
        lookahead = uint64_lanes(data)[apostrophes]
        bytes_left = ends[ends.searchsorted(apostrophes, "right")] - apostrophes
        for contraction in CONTRACTIONS:
            is_match = lookahead & LANE_MASKS[len(contraction)] == int.from_bytes(
                contraction, "little"
            )
            match_starts = apostrophes[is_match & (bytes_left >= len(contraction))]
            is_start[match_starts + 1], is_start[match_starts + len(contraction)] = (
                False,
                True,
            )

        piece_offsets = np.flatnonzero(is_start)
        list_offsets = np.r_[0, piece_offsets.searchsorted(ends)].astype(np.int32)
        return pa.ListArray.from_arrays(
            list_offsets, to_binary_array(data, np.diff(piece_offsets))
        )
