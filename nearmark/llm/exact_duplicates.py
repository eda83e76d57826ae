"""Incremental exact deduplication of a corpus that is ingested in batches.

The new texts in each batch form an immutable :class:`Snapshot` with binary fuse filters over their digests. A later
batch is first deduplicated internally, then probes the filters with one digest per distinct text. Only filter hits
are joined with the snapshot's digests, and only texts with matching digests are compared byte for byte. Two texts
are duplicates if they are identical after ASCII lowercasing.
"""

from __future__ import annotations

import hashlib
import math
import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    percentile_approx,
    pmod,
    translate,
    xxhash64,
)

from nearmark.llm.corpus import select_texts_by_id
from nearmark.llm.fuse_filter import FuseFilter
from nearmark.llm.joins import attach, salted_join, bloom_filtered_join
from nearmark.llm.words import as_bytes, chunks
from nearmark.runtime import CheckpointedFrame, pin

DIGESTS_PER_TASK = 1 << 17
FILTER_SCHEMA = "shard bigint, seed bigint, segment_length bigint, slots binary"


def _digest(normalized_text: bytes) -> bytes:
    return hashlib.sha256(normalized_text).digest()


def _compute_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        digests = [_digest(text) for text in as_bytes(pc.ascii_lower(chunk["text"]))]
        yield pa.RecordBatch.from_pydict({"doc_id": chunk["doc_id"], "digest": digests})


def _ascii_lower(column: str) -> Column:
    return translate(column, string.ascii_uppercase, string.ascii_lowercase)


def _assign_shards(entries: DataFrame, shards: int) -> DataFrame:
    return entries.withColumn("key", xxhash64("digest")).withColumn(
        "shard", pmod("key", lit(shards))
    )


def _build_filter(entries: pa.Table) -> pa.Table:
    fuse_filter = FuseFilter.of(entries["key"].to_numpy())
    fields = {
        "seed": fuse_filter.seed,
        "segment_length": fuse_filter.segment_length,
        "slots": fuse_filter.slots.tobytes(),
    }
    return pa.Table.from_pylist([{"shard": entries["shard"][0].as_py(), **fields}])


def _probe_filter(entries: pa.Table, filters: pa.Table) -> pa.Table:
    is_candidate = np.zeros(len(entries), bool)
    for row in filters.to_pylist():
        fuse_filter = FuseFilter(
            row["seed"], row["segment_length"], np.frombuffer(row["slots"], np.uint8)
        )
        is_candidate |= fuse_filter.may_hold(entries["key"].to_numpy())
    return entries.select(["doc_id", "digest"]).filter(is_candidate)


@dataclass(frozen=True)
class Snapshot:
    """An index of distinct texts: ``entries`` (doc_id, digest), ``texts`` (doc_id, text) and one filter per shard."""

    entries: DataFrame
    texts: DataFrame
    filters: DataFrame
    shards: int

    def save(self, folder: str) -> None:
        """Write the snapshot to a new folder. Filters are written last, so a partial write cannot be loaded."""
        texts_df = attach(self.texts, pin(self.entries), "doc_id")
        texts_df.write.parquet(f"{folder}/texts")
        self.filters.withColumn("shards", lit(self.shards)).write.parquet(
            f"{folder}/filters"
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Snapshot:
        texts_df = spark.read.parquet(f"{folder}/texts")
        filters = spark.read.parquet(f"{folder}/filters")
        shards = filters.agg(F.max("shards")).first()[0] or 1
        return cls(
            texts_df.select("doc_id", "digest"),
            texts_df.select("doc_id", "text"),
            filters.drop("shards"),
            shards,
        )

    def screen(self, entries: DataFrame, count: int) -> DataFrame:
        """Return the entries whose digest may be in the snapshot. ``count`` is an upper bound on the input rows."""
        num_slices = max(1, math.ceil(count / self.shards / DIGESTS_PER_TASK))
        probe_df = _assign_shards(entries, self.shards).withColumn(
            "slice", pmod(xxhash64("doc_id"), lit(num_slices))
        )
        filters = self.filters.selectExpr(
            "*", f"explode(sequence(0L, {num_slices - 1}L)) AS slice"
        )
        cogrouped = probe_df.groupBy("shard", "slice").cogroup(
            filters.groupBy("shard", "slice")
        )
        return cogrouped.applyInArrow(_probe_filter, "doc_id bigint, digest binary")

    def match(self, entries: DataFrame, count: int, texts: DataFrame) -> DataFrame:
        """Return (text_id, known_id) for each entry already in the snapshot, verified by comparing the full text."""
        candidates = pin(self.screen(entries, count).toDF("text_id", "digest"))
        pairs = pin(
            bloom_filtered_join(
                self.entries.toDF("known_id", "digest"), candidates, "digest"
            ).drop("digest")
        )
        existing_df = bloom_filtered_join(
            self.texts.toDF("known_id", "known"), pairs, "known_id"
        )
        incoming_df = bloom_filtered_join(
            texts.toDF("text_id", "text"), pairs, "text_id", how="left_semi"
        )
        joined_df = existing_df.join(incoming_df.hint("merge"), "text_id")
        is_equal = (col("text") == col("known")) | (
            _ascii_lower("text") == _ascii_lower("known")
        )
        return joined_df.where(is_equal).select("text_id", "known_id")


@dataclass(frozen=True)
class IngestedBatch:
    """Ingested ``texts`` and their ``members``: doc_id, digest and text_id, the canonical doc_id for that text."""

    texts: DataFrame
    members: CheckpointedFrame

    def snapshot(self) -> Snapshot:
        """Build a snapshot of the texts first seen in this batch."""
        entries = self.members.frame.where("doc_id = text_id").select(
            "doc_id", "digest"
        )
        shards = max(1, math.ceil(self.members.rows / DIGESTS_PER_TASK))
        keys_df = _assign_shards(entries, shards).select("shard", "key")
        filters = pin(
            keys_df.groupBy("shard").applyInArrow(_build_filter, FILTER_SCHEMA)
        ).frame
        return Snapshot(entries, self.texts, filters, shards)


def _group_duplicates(texts: DataFrame) -> CheckpointedFrame:
    """Assign each document a canonical text_id within its batch. Only texts with a duplicate digest are re-read."""
    digests_df = pin(
        texts.mapInArrow(_compute_digests, "doc_id bigint, digest binary")
    ).frame
    duplicate_digests = pin(
        digests_df.groupBy("digest").count().where("count > 1").select("digest")
    )
    candidate_ids = pin(
        salted_join(digests_df, duplicate_digests, "digest").select("doc_id")
    )
    normalized_df = pin(
        bloom_filtered_join(texts, candidate_ids, "doc_id").withColumn(
            "text", _ascii_lower("text")
        )
    ).frame
    canonical_ids = pin(
        normalized_df.groupBy("text").agg(F.max("doc_id").alias("text_id"))
    )
    id_mapping = pin(salted_join(normalized_df, canonical_ids, "text").drop("text"))
    members_df = attach(digests_df, id_mapping, "doc_id", how="left")
    return pin(members_df.withColumn("text_id", coalesce("text_id", "doc_id")))


def _ingest(texts: DataFrame, snapshots: Sequence[Snapshot]) -> IngestedBatch:
    members = _group_duplicates(texts)
    if not snapshots:
        return IngestedBatch(texts, members)
    entries = members.frame.where("doc_id = text_id").select("doc_id", "digest")
    matches = pin(
        reduce(
            DataFrame.union,
            (snapshot.match(entries, members.rows, texts) for snapshot in snapshots),
        )
    )
    joined_df = salted_join(members.frame, matches, "text_id", how="left")
    return IngestedBatch(
        texts,
        pin(
            joined_df.selectExpr(
                "doc_id", "digest", "coalesce(known_id, text_id) AS text_id"
            )
        ),
    )


def ingest(documents: DataFrame, snapshots: Sequence[Snapshot] = ()) -> IngestedBatch:
    """Find duplicates within a batch of documents and against ``snapshots``. The batch's ids must be new.

    A document introduces a new text if its text_id equals its doc_id. Nulls and duplicate ids are handled as in
    :func:`find_copies`.
    """
    return _ingest(select_texts_by_id(documents), snapshots)


def find_copies(documents: DataFrame) -> DataFrame:
    """Group exact duplicates and mark the document with the largest id in each group as kept.

    The older half of the documents, by id, becomes a snapshot, and the newer half is ingested against it.

    Returns one row per document with doc_id, keep_id, group_size, kept and digest (SHA-256 of the lowercased text).
    Null text is treated as an empty string, and texts are compared in full regardless of length. Rows with a null
    id are dropped, and duplicate ids resolve to the lexicographically greatest text. Other columns are ignored,
    and empty input returns no rows.
    """
    texts = select_texts_by_id(documents)
    median_id = texts.agg(percentile_approx("doc_id", 0.5)).first()[0] or 0
    older_batch = _ingest(texts.where(col("doc_id") <= median_id), [])
    newer_batch = _ingest(
        texts.where(col("doc_id") > median_id), [older_batch.snapshot()]
    )
    members_df = older_batch.members.frame.unionByName(newer_batch.members.frame)
    groups_df = members_df.groupBy("text_id").agg(
        F.max("doc_id").alias("largest"), F.count("*").alias("size")
    )
    return salted_join(
        members_df, pin(groups_df.where("size > 1")), "text_id", how="left"
    ).selectExpr(
        "doc_id",
        "coalesce(largest, doc_id) AS keep_id",
        "coalesce(size, 1) AS group_size",
        "doc_id = coalesce(largest, doc_id) AS kept",
        "digest",
    )
