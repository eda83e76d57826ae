"""Byte-level BPE: encode text to token ids using a published rank file, and decode ids back to bytes."""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from nearmark.functions.arrow import concat_binary_values, to_list_array
from nearmark.llm.corpus import sanitize_text
from nearmark.llm.hashing import HashArray
from nearmark.llm.merge_tree import (
    NO_RANK,
    leaf_count,
    merge_pieces_batched,
    merge_piece,
    pair_keys,
)
from nearmark.llm.pieces import SPLIT_PATTERN, ClassSplitter, PatternSplitter
from nearmark.llm.words import byte_lengths, chunks
from nearmark.runtime import broadcast_model

BYTES_PER_CALL = 2 << 20
PIECE_CACHE_SIZE = 300_000
MIN_PIECES_PER_BATCH = 32
LEAVES_PER_BATCH = 1 << 15
LISTS_PER_DECODE = 256
ENCODED_SCHEMA = "doc_id bigint, token_ids array<int>"


@dataclass(frozen=True)
class Vocabulary:
    """Token ranks, which also serve as token ids, and the pre-tokenization pattern."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @classmethod
    def read(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Read a local ``.tiktoken`` file on the driver. Each line holds a base64 token and its rank."""
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )


class Codec:
    """A BPE encoder and decoder with lookup tables precomputed from a vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self._ranks = ranks = dict(vocabulary.ranks)
        self._splitter = (
            ClassSplitter()
            if vocabulary.pattern == SPLIT_PATTERN
            else PatternSplitter(vocabulary.pattern)
        )
        self._byte_tokens = np.array([ranks[bytes([byte])] for byte in range(256)])
        splits = (
            (token[:i], token[i:], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
        )
        pairs = [
            (ranks[left], ranks[right], rank)
            for left, right, rank in splits
            if left in ranks and right in ranks
        ]
        left_ids, right_ids, merged_ids = np.array(pairs, np.int64).reshape(-1, 3).T
        self._pair_ranks = HashArray(
            pair_keys(left_ids, right_ids), merged_ids, NO_RANK
        )
        tokens = pa.array(list(ranks), pa.binary())
        ids = np.fromiter(ranks.values(), np.int32)
        self._whole_tokens = pa.RecordBatch.from_pydict(
            {"piece": tokens, "ids": to_list_array(ids[:, None])}
        )
        self._spellings = tokens.take(
            pc.index_in(np.arange(ids.max() + 1, dtype=np.int32), pa.array(ids))
        )

    def encode(
        self, texts: pa.Array, cache: pa.RecordBatch | None = None
    ) -> tuple[pa.ListArray, pa.RecordBatch]:
        """Return the token ids of each text, and a ``cache`` of merged pieces to pass to the next call."""
        if cache is None or len(cache) > len(self._whole_tokens) + PIECE_CACHE_SIZE:
            cache = self._whole_tokens
        pieces = self._splitter.split(texts)
        distinct = pieces.values.dictionary_encode()
        cache_indices = (
            pc.index_in(distinct.dictionary, cache["piece"])
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        misses = np.flatnonzero(cache_indices < 0)
        misses = misses[np.argsort(byte_lengths(distinct.dictionary)[misses])]
        cache_indices[misses] = len(cache) + np.arange(len(misses))
        cache = pa.concat_batches(
            [cache, *self._merge_all(distinct.dictionary.take(misses))]
        )
        ids = cache["ids"].take(cache_indices[distinct.indices.to_numpy()])
        return (
            pa.ListArray.from_arrays(ids.offsets.take(pieces.offsets), ids.values),
            cache,
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, or to null if the list is null or contains a null or unknown id."""
        ids = id_lists.flatten()
        offsets = pc.subtract(id_lists.offsets, id_lists.offsets[0])
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._spellings)))
        token_bytes = self._spellings.take(pc.if_else(in_range, ids, None))
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, token_bytes, mask=id_lists.is_null()), b""
        )

    def _merge_all(self, pieces: pa.Array) -> Iterator[pa.RecordBatch]:
        """Yield pieces with their token ids, batched by merge tree size. ``pieces`` must be in ascending length."""
        lengths, start = byte_lengths(pieces), 0
        while start < len(pieces):
            num_leaves = leaf_count(int(lengths[start]))
            end = min(
                lengths.searchsorted(num_leaves, "right"),
                start + max(1, LEAVES_PER_BATCH // num_leaves),
            )
            batch, start = pieces[start:end], end
            yield pa.RecordBatch.from_pydict(
                {"piece": batch, "ids": self._merge(batch, num_leaves)}
            )

    def _merge(self, pieces: pa.Array, num_leaves: int) -> pa.ListArray:
        if len(pieces) < MIN_PIECES_PER_BATCH:
            return pa.array(
                [merge_piece(piece, self._ranks) for piece in pieces.to_pylist()],
                pa.list_(pa.int32()),
            )
        tokens = np.full((len(pieces), num_leaves), NO_RANK)
        tokens[np.arange(num_leaves) < byte_lengths(pieces)[:, None]] = (
            self._byte_tokens[concat_binary_values(pieces)]
        )
        merged = merge_pieces_batched(tokens, self._pair_ranks)
        return to_list_array(merged.astype(np.int32), merged != NO_RANK)


def encode(
    documents: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Return doc_id and token_ids for every row. Adds no special tokens and requires no shuffle.

    With ``round_trip``, the same task also decodes the ids into the binary column ``decoded``.

    Null and empty texts produce no ids, and a piece of n bytes takes O(n log n) time at any length. Among pairs of
    equal rank, the leftmost merges first. Duplicate rows and rows with a null id are encoded like any other,
    extra columns are ignored, and empty input produces no rows.
    """
    codec = broadcast_model(documents.sparkSession, Codec(vocabulary))

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = None
        for chunk in chunks(batches, size=BYTES_PER_CALL):
            ids, cache = codec.value.encode(chunk["text"], cache)
            encoded = pa.RecordBatch.from_pydict(
                {"doc_id": chunk["doc_id"], "token_ids": ids}
            )
            yield (
                encoded.append_column("decoded", codec.value.decode(ids))
                if round_trip
                else encoded
            )

    texts = documents.select(col("doc_id").cast("bigint"), sanitize_text())
    return texts.mapInArrow(
        encode_partition,
        f"{ENCODED_SCHEMA}, decoded binary" if round_trip else ENCODED_SCHEMA,
    )


def decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode a column of id lists to bytes, or to null if a list is null or contains a null or unknown id."""
    codec = Codec(vocabulary)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        starts = range(0, len(id_lists), LISTS_PER_DECODE)
        return pa.concat_arrays(
            [codec.decode(id_lists.slice(start, LISTS_PER_DECODE)) for start in starts]
        )

    return arrow_udf(decode_batch, "binary")(token_ids)
