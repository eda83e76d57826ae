"""Compact reports on manifests, fingerprints and tries for comparing runs. Long values are replaced by digests."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from nearmark.functions.sql import aggregate, with_columns
from nearmark.llm.fingerprints import compare_pairs, fingerprint, likeness
from nearmark.llm.merkle import Manifest
from nearmark.llm.prefix_trie import PrefixTrie
from nearmark.runtime import frees_scratch, pin

ID_SPAN_BITS = 16
DIGESTS_PER_BATCH = 10_000


@frees_scratch
def audit_against(documents: DataFrame, presented: DataFrame) -> DataFrame:
    """Build a Merkle manifest of ``documents`` and verify every ``presented`` row against it.

    Returns doc_id, leaf, subroot, root, proof_sha256 (the SHA-256 of the proof's siblings, in order), folded_root
    and verified for each row. See :meth:`~nearmark.llm.merkle.Manifest.verify`.
    """
    siblings = "array_join(transform(proof, step -> step.before || step.after), '')"
    results = with_columns(
        Manifest.build(documents).verify(presented),
        proof_sha256=f"sha2({siblings}, 256)",
    )
    return results.select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"
    )


@frees_scratch
def compare_revisions(revisions: DataFrame) -> DataFrame:
    """Compute the similarity of each ``text`` to its ``edited`` version and, as a baseline, to document ``next_id``.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next for each row.
    Null texts are treated as empty, and near_next is null if either id is null or not found.
    """
    fingerprinted = revisions.select(
        "doc_id",
        col("next_id").alias("other_id"),
        expr("bigint(coalesce(length(text), 0)) AS n_chars"),
        expr("sha2(coalesce(edited, ''), 256) AS edited_sha256"),
        fingerprint("text").alias("fingerprint"),
        fingerprint("edited").alias("edited_fingerprint"),
    )
    fingerprints = pin(fingerprinted).frame
    edit_similarity = fingerprints.withColumn(
        "near_edited", likeness("fingerprint", "edited_fingerprint")
    )
    next_similarity = compare_pairs(fingerprints, fingerprints).withColumnRenamed(
        "likeness", "near_next"
    )
    return edit_similarity.join(
        next_similarity.hint("merge"), ["doc_id", "other_id"], "left"
    ).drop("other_id")


def _hash_id_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[dict]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["node"].to_pylist(), batch["ids"].to_pylist())
        )
        for node, id_ranges in groupby(rows, itemgetter(0)):
            digest = hashlib.sha256(next(id_ranges)[1].encode())
            for _, ids in id_ranges:
                digest.update(f",{ids}".encode())
            yield {"node": node, "ids_sha256": digest.hexdigest()}

    return (
        pa.RecordBatch.from_pylist(rows)
        for rows in batched(iter_digests(), DIGESTS_PER_BATCH)
    )


def _compute_id_digests(paths: DataFrame) -> DataFrame:
    """Compute the SHA-256 of each ``node``'s ``conv_id`` values, sorted ascending and joined by commas.

    Sorting and concatenation are distributed across tasks by id range. SHA-256 itself cannot be parallelized, so a
    node's ranges are streamed through it in a single task, which holds only one batch in memory at a time.
    """
    bucketed = with_columns(paths, stretch=f"shiftright(conv_id, {ID_SPAN_BITS})")
    id_ranges = aggregate(
        bucketed,
        ["node", "stretch"],
        ids="array_join(sort_array(collect_list(conv_id)), ',')",
    )
    sorted_ranges = id_ranges.repartition("node").sortWithinPartitions(
        "node", "stretch"
    )
    return sorted_ranges.mapInArrow(_hash_id_ranges, "node binary, ids_sha256 string")


@frees_scratch
def describe_trie(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """Summarize the :class:`~nearmark.llm.prefix_trie.PrefixTrie` nodes, keyed by minimum ``conv_id`` and depth.

    ``ends_sha256`` is the digest of the sorted, comma-separated ids of the conversations that end at the node.
    """
    trie = PrefixTrie.build(turns, conv_ids)
    end_digests = _compute_id_digests(trie.paths.where("is_last"))
    count_cols = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    return trie.nodes.join(end_digests.hint("merge"), "node", "left").selectExpr(
        "conv_id",
        "depth",
        "parent_conv_id",
        *count_cols,
        "coalesce(ids_sha256, sha2('', 256)) AS ends_sha256",
    )
