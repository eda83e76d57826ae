"""Find the keys that occur in more than one document, when every document has hundreds of keys.

A posting records that a key occurs at a position (``place``) in a document. Each task first resolves the repeats among
its own documents map-side, so a key that most documents share is shuffled once per task. The remaining postings are
shuffled as compact binary rows (packs), one per hash bucket, and each bucket is resolved in memory. If there are so
many buckets that packs would be nearly empty, the shuffle runs in two stages: postings go to coarse buckets first and
are repacked there for the fine buckets.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from nearmark.functions.arrow import (
    concat_binary_values,
    split_runs,
    mark_run_starts,
    to_binary_array,
)
from nearmark.functions.sql import with_columns
from nearmark.llm.hashing import changes, first_occurrences
from nearmark.runtime import task_slots

POSTINGS_PER_FLUSH = 1 << 19
POSTINGS_PER_BUCKET = 1 << 18
BUCKETS_PER_TASK = 32
MIN_POSTINGS_PER_PACK = 16
PACK_SCHEMA = "bucket bigint, n bigint, keys binary, id_gaps binary, places binary, settled binary"
REPEAT_COLUMNS = ("doc_id", "place", "earlier_id", "earlier_place")


class Postings(NamedTuple):
    """Uniformly distributed 64-bit keys with the documents and positions at which they occur."""

    keys: np.ndarray
    doc_ids: np.ndarray
    places: np.ndarray

    def at(self, indexer: np.ndarray) -> Postings:
        return Postings(self.keys[indexer], self.doc_ids[indexer], self.places[indexer])


def _encode_varints(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Encode integers as base-128 varints, with one binary value for each run that begins at ``starts``."""
    values = values.view(np.uint64)
    lengths = np.ones(len(values), np.int64)
    for shift in range(7, int(values.max()).bit_length(), 7):
        lengths += values >> shift > 0
    data = np.empty(lengths.sum(), np.uint8)
    offsets = lengths.cumsum() - lengths
    while len(values):
        has_more = values > 0x7F
        data[offsets] = values.astype(np.uint8) | (has_more.view(np.uint8) << 7)
        values = values[has_more] >> 7
        offsets = offsets[has_more] + 1
    return to_binary_array(data, np.add.reduceat(lengths, starts))


def _decode_varints(column: pa.ChunkedArray) -> np.ndarray:
    data = concat_binary_values(column)
    last_offsets = np.flatnonzero(data <= 0x7F)
    lengths = np.diff(last_offsets, prepend=-1)
    values = data[last_offsets].astype(np.uint64)
    for lookback in range(1, lengths.max()):
        incomplete = np.flatnonzero(lengths > lookback)
        values[incomplete] = (values[incomplete] << 7) | (
            data[last_offsets[incomplete] - lookback] & 0x7F
        )
    return values.view(np.int64)


def _resolve_repeats(
    postings: Postings, with_keys: bool, with_origins: bool
) -> tuple[np.ndarray, Postings]:
    """Split postings sorted by document into a matrix of repeats and the postings of each key's first document."""
    first_indices = first_occurrences(postings.keys)
    is_linked = is_repeat = postings.doc_ids != postings.doc_ids[first_indices]
    if with_origins:
        is_linked = np.bincount(first_indices, is_repeat)[first_indices] > 0
    later = postings.at(is_linked)
    earlier = postings.at(first_indices[is_linked])
    columns = [
        later.doc_ids,
        later.places,
        earlier.doc_ids,
        earlier.places,
        *[later.keys.view(np.int64)] * with_keys,
    ]
    is_run_start = changes(*columns)
    return np.column_stack([column[is_run_start] for column in columns]), postings.at(
        ~is_repeat
    )


def _buffer_postings(chunks: Iterable[Postings]) -> Iterator[Postings]:
    pending, size = [], 0
    for chunk in chunks:
        pending.append(chunk)
        size += len(chunk.keys)
        if size >= POSTINGS_PER_FLUSH:
            yield Postings(*map(np.concatenate, zip(*pending)))
            pending, size = [], 0
    if size:
        yield Postings(*map(np.concatenate, zip(*pending)))


def _pack_postings(
    postings: Postings, settled: np.ndarray, buckets: int, key_type: type
) -> pa.RecordBatch:
    """Serialize postings into one row per bucket. One row also stores the already resolved repeats (``settled``)."""
    bucket_ids = ((postings.keys >> 32) * np.uint64(buckets) >> 32).astype(
        np.min_scalar_type(buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    bucket_ids = bucket_ids[order]
    postings = postings.at(order)
    starts = np.flatnonzero(changes(bucket_ids))
    sizes = np.diff(starts, append=len(bucket_ids))
    keys = postings.keys.astype(key_type)
    id_deltas = np.diff(postings.doc_ids, prepend=0)
    id_deltas[starts] = postings.doc_ids[starts]
    stores_repeats = np.arange(len(starts)) == int(keys[0]) % len(starts)
    return pa.RecordBatch.from_pydict(
        {
            "bucket": bucket_ids[starts].astype(np.int64),
            "n": sizes,
            "keys": to_binary_array(keys, sizes * keys.itemsize),
            "id_gaps": _encode_varints(id_deltas, starts),
            "places": _encode_varints(postings.places, starts),
            "settled": to_binary_array(
                settled.ravel(), stores_repeats * settled.nbytes
            ),
        }
    )


def _unpack_postings(packs: pa.Table, key_type: type) -> Postings:
    """Deserialize the postings of one bucket, sorted by document id."""
    sizes = packs["n"].to_numpy()
    id_deltas = _decode_varints(packs["id_gaps"])
    prefix_sums = id_deltas.cumsum()
    doc_ids = prefix_sums - np.repeat(
        (prefix_sums - id_deltas)[sizes.cumsum() - sizes], sizes
    )
    keys = concat_binary_values(packs["keys"]).view(key_type).astype(np.uint64)
    return Postings(keys, doc_ids, _decode_varints(packs["places"])).at(
        np.argsort(doc_ids, kind="stable")
    )


def _iter_buckets(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Yield the packs of each bucket. The input must be sorted by bucket."""
    runs = (
        run
        for batch in batches
        for run in split_runs(batch, mark_run_starts(batch, ["bucket"]))
    )
    return (bucket for _, bucket in groupby(runs, lambda run: run["bucket"][0].as_py()))


def _repacked(
    coarse_packs: DataFrame, coarse: int, buckets: int, key_type: type, tasks: int
) -> DataFrame:
    """Convert packs for ``coarse`` buckets, which hold full 64-bit keys, into packs for ``buckets`` fine buckets.

    Each coarse bucket covers a range of fine buckets, and is salted into groups of about ``POSTINGS_PER_FLUSH``
    postings.
    """
    num_salts = math.ceil(buckets * POSTINGS_PER_BUCKET / POSTINGS_PER_FLUSH / coarse)

    def repack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for salted_bucket in _iter_buckets(batches):
            packs = pa.Table.from_batches(list(salted_bucket))
            yield _pack_postings(
                _unpack_postings(packs, np.uint64),
                concat_binary_values(packs["settled"]),
                buckets,
                key_type,
            )

    salted = with_columns(
        coarse_packs,
        bucket=f"bucket * {num_salts} + pmod(xxhash64(keys, id_gaps), {num_salts})",
    )
    partitioned = salted.repartition(tasks, "bucket").sortWithinPartitions(
        "bucket", "keys", "id_gaps", "places"
    )
    return partitioned.mapInArrow(repack, PACK_SCHEMA)


def find_repeats(
    rows: DataFrame,
    make_postings: Callable[[Iterable[pa.RecordBatch]], Iterable[Postings]],
    expected_postings: float,
    sort_columns: tuple[str, ...] = ("doc_id",),
    key_type: type = np.uint64,
    with_keys: bool = False,
    with_origins: bool = False,
) -> DataFrame:
    """Link every posting whose key occurs in a document with a smaller id to one such occurrence.

    ``make_postings`` converts rows into about ``expected_postings`` postings in total, preserving their order.
    ``sort_columns`` must start with ``doc_id`` and uniquely identify a row, so that task retries are deterministic.
    Setting ``key_type`` to uint32 shrinks the shuffle, but about one posting in ten thousand gets a false link.
    If ``with_origins`` is set, the first document's postings of a shared key are included, linked to that document.

    Returns doc_id, place, earlier_id, earlier_place and, if ``with_keys`` is set, key. May contain duplicate rows.
    """
    slots = task_slots(rows.sparkSession)
    buckets = max(4 * slots, math.ceil(expected_postings / POSTINGS_PER_BUCKET))
    tasks = max(2 * slots, buckets // BUCKETS_PER_TASK)
    is_two_stage = buckets * MIN_POSTINGS_PER_PACK > POSTINGS_PER_FLUSH
    initial_buckets, initial_key_type = (
        (math.isqrt(buckets), np.uint64) if is_two_stage else (buckets, key_type)
    )
    output_columns = [*REPEAT_COLUMNS, *["key"] * with_keys]
    resolve = partial(_resolve_repeats, with_keys=with_keys, with_origins=with_origins)

    def combine_and_pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for postings in _buffer_postings(make_postings(batches)):
            resolved, unresolved = resolve(postings)
            yield _pack_postings(
                unresolved, resolved, initial_buckets, initial_key_type
            )

    def reduce_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in _iter_buckets(batches):
            packs = pa.Table.from_batches(list(bucket))
            map_side_repeats = (
                concat_binary_values(packs["settled"])
                .view(np.int64)
                .reshape(-1, len(output_columns))
            )
            for repeats in (
                map_side_repeats,
                resolve(_unpack_postings(packs, key_type))[0],
            ):
                yield pa.RecordBatch.from_arrays(list(repeats.T), output_columns)

    packed = rows.sortWithinPartitions(*sort_columns).mapInArrow(
        combine_and_pack, PACK_SCHEMA
    )
    if is_two_stage:
        packed = _repacked(packed, initial_buckets, buckets, key_type, tasks)
    partitioned = packed.repartition(tasks, "bucket").sortWithinPartitions("bucket")
    return partitioned.mapInArrow(
        reduce_buckets, ", ".join(f"{name} bigint" for name in output_columns)
    )
