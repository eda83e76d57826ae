"""Document fingerprints using context-triggered piecewise hashing (Kornblum, 2006).

A rolling hash over the last few bytes ends a piece wherever its low bits are all set, which happens on average once
per *block size* bytes. Each piece is hashed to one character. Boundaries depend only on local context, so an edit
changes only nearby characters, and the edit distance between two signatures estimates how much their texts differ.

The fingerprint format is ``BLOCK_SIZE:SIGNATURE:SIGNATURE_AT_DOUBLE_BLOCK_SIZE``.
"""

from __future__ import annotations

import string
import zlib
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr

from nearmark.llm.hashing import GOLDEN_GAMMA, mix64
from nearmark.llm.joins import salted_join
from nearmark.runtime import pin

WINDOW_BYTES = 7
MAX_PIECES = 64
# Maximum piece length, in block sizes. Forces a split in spans with no trigger point, such as periodic text.
MAX_PIECE_BLOCKS = 4
CHUNK_BYTES = 1 << 16
# Characters used to encode piece hashes in a signature.
BASE64_ALPHABET = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"


def _trigger_levels(data: bytes) -> np.ndarray:
    """Count the rolling hash's trailing one bits at each byte. A count of n ends a piece at block sizes up to 2^n."""
    windows = np.ndarray(len(data), "<u8", bytes(7) + data, strides=(1,))
    levels = np.empty(len(data), np.uint8)
    for start in range(0, len(data), CHUNK_BYTES):
        chunk_slice = slice(start, start + CHUNK_BYTES)
        hashes = mix64((windows[chunk_slice] >> 8 * (8 - WINDOW_BYTES)) + GOLDEN_GAMMA)
        levels[chunk_slice] = np.bitwise_count(hashes & ~(hashes + 1))
    return levels


def _piece_starts(levels: np.ndarray, level: int) -> list[int] | None:
    """Return piece start offsets at block size 2^``level``, or None if there are more than ``MAX_PIECES`` pieces."""
    triggers = levels[:-1] >= level
    max_piece_bytes = MAX_PIECE_BLOCKS << level
    if np.count_nonzero(triggers) >= MAX_PIECES:
        return None
    bounds = [0, *(np.flatnonzero(triggers) + 1).tolist(), len(levels)]
    starts = [
        start
        for span_start, span_end in pairwise(bounds)
        for start in range(span_start, span_end, max_piece_bytes)
    ]
    return starts if len(starts) <= MAX_PIECES else None


def _compute_signature(data: bytes, starts: list[int]) -> str:
    pieces = pairwise([*starts, len(data)])
    return "".join(
        [
            BASE64_ALPHABET[zlib.crc32(data[start:end]) % len(BASE64_ALPHABET)]
            for start, end in pieces
        ]
    )


def _compute_fingerprint(data: bytes) -> str:
    levels = _trigger_levels(data)
    level = (max(len(data) - 1, 0) // (MAX_PIECES * MAX_PIECE_BLOCKS)).bit_length()
    while (starts := _piece_starts(levels, level)) is None:
        level += 1
    return f"{1 << level}:{_compute_signature(data, starts)}:{_compute_signature(data, _piece_starts(levels, level + 1))}"


def _compute_fingerprints(texts: pa.Array) -> pa.Array:
    return pa.array(
        [_compute_fingerprint(text.as_py() or b"") for text in texts], pa.string()
    )


def fingerprint(text_col: str) -> Column:
    """Compute the fingerprint of the UTF-8 bytes in ``text_col``.

    The block size is the smallest power of two that splits the whole text into at most 64 pieces, so long texts are
    never truncated. Identical texts have identical fingerprints. Null or empty text produces '1::'.
    """
    return arrow_udf(_compute_fingerprints, "string")(col(text_col).cast("binary"))


def likeness(left_col: str, right_col: str) -> Column:
    """Compute the similarity of two fingerprint columns as 1 - edit distance / length of the longer signature.

    Signatures are compared at their smallest common block size. If there is none, the texts differ too much in length
    and the similarity is 0. Identical fingerprints score 1, unrelated texts score about 0.03, and nulls propagate.
    """
    block_sizes = {
        name: f"bigint(split_part(`{name}`, ':', 1))" for name in (left_col, right_col)
    }
    common_size = f"greatest({block_sizes[left_col]}, {block_sizes[right_col]})"
    left_sig, right_sig = (
        f"split_part(`{name}`, ':', IF({block_sizes[name]} = {common_size}, 2, 3))"
        for name in (left_col, right_col)
    )
    distance = f"levenshtein({left_sig}, {right_sig}) / greatest(length({left_sig}), length({right_sig}), 1)"
    return expr(
        f"IF({common_size} > 2 * least({block_sizes[left_col]}, {block_sizes[right_col]}), 0D, 1 - {distance})"
    )


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for every row, including duplicates and null ids, without a shuffle."""
    return documents.select("doc_id", fingerprint("text").alias("fingerprint"))


def compare_pairs(pairs: DataFrame, fingerprints: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``other_id`` and ``likeness`` for each distinct pair, using only stored fingerprints.

    If an id has several fingerprints, the lexicographically greatest is used. Null or unmatched ids produce a null
    ``likeness``.
    """
    doc_fingerprints = pin(
        fingerprints.groupBy("doc_id").agg(F.max("fingerprint").alias("own"))
    )
    other_fingerprints = replace(
        doc_fingerprints, frame=doc_fingerprints.frame.toDF("other_id", "other")
    )
    joined_df = salted_join(
        pairs.select("doc_id", "other_id").distinct(),
        doc_fingerprints,
        "doc_id",
        how="left",
    )
    joined_df = salted_join(joined_df, other_fingerprints, "other_id", how="left")
    return joined_df.select(
        "doc_id", "other_id", likeness("own", "other").alias("likeness")
    )
